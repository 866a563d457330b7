"""Categorical naive Bayes tables and scores.

Priors are class shares; likelihoods are count(class, value) / count(class)
with no smoothing and no row for unseen pairs.  Scores are unnormalised:
prior times the product of the row's likelihoods, 0 for an unseen pair.

Scoring never shuffles the scored rows: the likelihoods become one small
lookup table (one row per distinct feature value, one column per class),
checkpointed once and joined to the rows per feature; the planner
broadcasts it once its real size is known.  The priors ride along in the
first feature's factors, joined on the class, so no one-row cross join is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def class_priors(df: DataFrame, label: str) -> DataFrame:
    """(label, rows, prior) per non-NULL class; NULL labels count in the total."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    # ``total`` is one row; it is joined on a constant key so the planner
    # broadcasts it instead of shuffling the per-class counts.
    out = (per_class.withColumn("_k", F.lit(1))
                    .join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k"))
    return out.where(F.col(label).isNotNull()).select(
        label, "rows", (F.col("rows") / F.col("_total")).cast("double").alias("prior"))


def feature_values(df: DataFrame, label: str, features: dict[str, object]) -> DataFrame:
    """Long table (label, feature, value) for each row and feature; values as text."""
    pairs = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"))
             for name in features]
    projected = df.select(F.col(label), *[(F.col(c) if isinstance(c, str) else c).alias(n)
                                          for n, c in features.items()])
    return projected.select(label, F.explode(F.array(*pairs)).alias("_p")).select(
        label, "_p.feature", "_p.value")


def class_likelihoods(df: DataFrame, label: str, features: dict[str, object]) -> DataFrame:
    """(feature, label, value, rows, likelihood) for every observed pair.

    ``features`` maps a feature name to a column name or expression.  The
    denominator is all rows of the class, including rows whose value is NULL.
    """
    class_rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))
    pairs = (feature_values(df, label, features)
             .where(F.col(label).isNotNull() & F.col("value").isNotNull())
             .groupBy("feature", label, "value").agg(F.count(F.lit(1)).alias("rows")))
    return pairs.join(class_rows, label).select(
        "feature", label, "value", "rows",
        (F.col("rows") / F.col("_class_rows")).cast("double").alias("likelihood"))


def lookup_table(priors: DataFrame, likelihoods: DataFrame, label: str, classes: dict[str, str],
                 first_feature: str) -> DataFrame:
    """(feature, value, one factor column per class) for scoring.

    The factor is the likelihood; for ``first_feature`` it is multiplied by
    the class prior (joined on the class), so a score is the product of one
    factor per feature.  One row per distinct feature value.
    """
    lk = likelihoods.join(priors.select(label, "prior"), label, "left")
    factor = F.when(F.col("feature") == first_feature, F.col("likelihood") * F.col("prior")) \
              .otherwise(F.col("likelihood"))
    return lk.groupBy("feature", "value").agg(
        *[F.max(F.when(F.col(label) == cls, factor)).alias(out) for out, cls in classes.items()])


BROADCAST_ROWS = 2_000_000  # lookup rows (distinct feature values) up to which it is broadcast


def score_rows(df: DataFrame, id_col: str, label: str, features: dict[str, object],
               priors: DataFrame, likelihoods: DataFrame, classes: dict[str, str],
               keep: list[str] | None = None, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Unnormalised score per row and class: prior * product of likelihoods.

    ``classes`` maps an output column name to a class value.  A row with a
    NULL in any feature scores NULL for every class.  The lookup table (one
    row per distinct feature value) is checkpointed once and its rows
    counted: up to ``broadcast_rows`` it is broadcast, so the scored rows
    are never shuffled; beyond that the joins stay shuffle joins.
    """
    keep = keep or []
    names = list(features)
    checkpoint_root(df.sparkSession)
    table = lookup_table(priors, likelihoods, label, classes, names[0]).checkpoint(eager=True)
    small = table.count() <= broadcast_rows
    rows = df.select(id_col, *keep, *[(F.col(c) if isinstance(c, str) else c).cast("string").alias(f"_v_{n}")
                                     for n, c in features.items()])
    score = None
    for i, name in enumerate(names):
        lookup = table.where(F.col("feature") == name).select(
            F.col("value").alias(f"_v_{name}"), *[F.col(out).alias(f"_{out}_{i}") for out in classes])
        rows = rows.join(F.broadcast(lookup) if small else lookup, f"_v_{name}", "left")
        factors = {out: F.coalesce(F.col(f"_{out}_{i}"), F.lit(0.0)) for out in classes}
        score = factors if score is None else {o: score[o] * factors[o] for o in classes}
    missing = None
    for name in names:
        cond = F.col(f"_v_{name}").isNull()
        missing = cond if missing is None else (missing | cond)
    return rows.select(id_col, *keep, *[F.when(~missing, score[o]).cast("double").alias(o) for o in classes])
