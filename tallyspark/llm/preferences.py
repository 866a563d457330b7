"""Preference examples from pairs of conversations, formatted for training.

A pair has a chosen and a rejected conversation. Their longest common run of
opening turns is the prompt and is rendered once; what follows is rendered as
the chosen and the rejected completion. In a completion only the assistant's
own words are to be trained on, which a mask per segment says.

The result has one row per rendered segment. So a conversation of any length is
spread over tasks, and no turn list is ever gathered. ``as_examples`` joins the
segments of ordinary conversations into one row per pair; ``fitting_examples``
does so for every pair that fits in a row and keeps the segments of the others.

Only SQL expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{}|>\n", "\n<|end|>\n"
PARTS = ("prompt", "chosen", "rejected")


def preference_segments(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Segments of each pair, from two tables (pair_id, turn, role, text).

    Columns: pair_id, part (prompt, chosen or rejected), turn, role, text (with
    its markers), n_trained (characters of it to train on: the assistant's
    words and the end marker in completions, else 0).

    Turns match if number, role and text are equal. Repeated rows count once;
    different rows with one turn number stand together, and match only if all
    of them do. NULL text is empty and a NULL role is ``user``; rows without a
    turn number are left out, as their place is unknown. A pair of equal
    conversations is all prompt; one with a single side is all completion.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.where("turn is not null").select(
            "pair_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.lit(name == "chosen").alias("is_chosen"))

    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("pair_id", "turn", "role", "text").agg(
        F.bool_or("is_chosen").alias("in_chosen"), F.bool_or(~F.col("is_chosen")).alias("in_rejected"))
    parting = turns.where("not (in_chosen and in_rejected)").groupBy(F.col("pair_id").alias("own_pair")).agg(F.min("turn").alias("parting"))
    placed = turns.join(parting, F.col("pair_id").eqNullSafe(F.col("own_pair")), "left")
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected")))))
    opening = F.concat(F.lit(OPEN.split("{}")[0]), "role", F.lit(OPEN.split("{}")[1]))
    trained = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return placed.withColumn("part", F.explode(parts)).select(
        "pair_id", "part", "turn", "role", F.concat(opening, "text", F.lit(CLOSE)).alias("text"),
        F.when(trained, F.length("text") + len(CLOSE)).otherwise(0).cast("long").alias("n_trained"))


def as_examples(segments: DataFrame) -> DataFrame:
    """One row per pair: pair_id, then per part its text and its trained stretches (start, length) in characters.

    For conversations that fit in one row, as a training example has to.
    """
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "n_trained")))
    wide = segments.groupBy("pair_id").pivot("part", list(PARTS)).agg(in_order)

    def masks(part: str):
        state = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
        return F.aggregate(F.coalesce(part, F.array().cast(wide.schema[part].dataType)), state, lambda s, x: F.struct(
            (s["end"] + F.length(x["text"])).alias("end"),
            F.when(x["n_trained"] > 0, F.concat(s["spans"], F.array(F.struct(
                (s["end"] + F.length(x["text"]) - x["n_trained"]).alias("start"), x["n_trained"].alias("length")))))
            .otherwise(s["spans"]).alias("spans")))["spans"]

    texts = [F.coalesce(F.array_join(F.transform(F.col(p), lambda x: x["text"]), ""), F.lit("")).alias(p) for p in PARTS]
    return wide.select("pair_id", *texts, *[masks(p).alias(f"{p}_mask") for p in PARTS[1:]])


def fitting_examples(segments: DataFrame, most_characters: int = 1 << 20) -> DataFrame:
    """Every pair: as one example if its rendered text has at most ``most_characters``, else as its segments.

    Examples have the columns of ``as_examples`` and NULL in those of segments
    (part, turn, role, text, n_trained); rows of longer pairs are the other way round.
    """
    longer = segments.groupBy(F.col("pair_id").alias("long_pair")).agg(F.sum(F.length("text")).alias("size")) \
        .where(F.col("size") > most_characters).select("long_pair")
    same = F.col("pair_id").eqNullSafe(F.col("long_pair"))
    examples = as_examples(segments.join(longer, same, "left_anti"))
    return examples.unionByName(segments.join(longer, same, "left_semi"), allowMissingColumns=True)
