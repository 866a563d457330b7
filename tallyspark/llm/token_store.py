"""Token ids in compressed, checksummed blocks: an adaptive context-mixing range coder.

Each block starts afresh, so it can be decoded and checked alone. Within a
block, two predictions compete for the next id: the one that last followed the
same two ids (order 2) and the one that last followed the same single id (order
1). How often each was right so far, given whether it was right last time, sets
the share of the coding range that it gets; the rest of the range is divided by
the ids' own frequencies (order 0), which the blocks of a part store once.

All blocks of a part are coded side by side. Reading must go id by id, one array
operation for all blocks. Writing knows all ids, so the predictions and shares of
whole blocks come from a few sorts, and only the coder itself goes step by step.

A store is a Parquet table with a row per frame: where it stands in the order of
documents, its documents and their lengths, and the coded bytes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .rows import slices
from .tokens import encoder, tokenizer_json

BLOCK = 1024            # ids in a block
SLOTS = 1 << 7          # remembered contexts per order and block
SHARE, BASE = 24, 16    # bits of the whole range, and of the order-0 table in it
PART = 1 << 21          # ids that are coded together
FRAME_BYTES = 6 << 20   # text in a frame

# Outcomes seen in one situation, packed: order 2 right, order 1 right, all, with ten bits each.
_RIGHT2, _RIGHT1, _NEITHER = (1 << 20) + 1, (1 << 20) + (1 << 10), 1 << 20
# Share of the range per outcome, by the number of all outcomes. Before the first, eight count as seen: one, one and six.
_PER_OUTCOME = ((1 << SHARE) - (1 << BASE)) // (8 + 2 * np.arange(BLOCK))


def _shares(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of the range for order 2 and order 1, and for each unit of the order-0 table."""
    part = _PER_OUTCOME.take(seen >> 20).astype(seen.dtype, copy=False)
    share1 = part * (1 + 2 * (seen >> 10 & 1023))
    unit = ((1 << SHARE) - share1 - part * (1 + 2 * (seen & 1023))) >> BASE
    return (1 << SHARE) - share1 - (unit << BASE), share1, unit      # order 2 takes what is left over


def _contexts(last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the contexts of order 1 and order 2."""
    mixed = last * 40503
    return mixed >> 5 & SLOTS - 1, (mixed ^ before * 30011) >> 4 & SLOTS - 1


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal keys of a row together, as places in the whole array, and which continue a run of them."""
    order = np.argsort(keys.astype(np.uint8), axis=1, kind="stable") + np.arange(0, keys.size, keys.shape[1])[:, None]
    ordered = keys.take(order)
    return order, np.concatenate([np.zeros((len(keys), 1), bool), ordered[:, 1:] == ordered[:, :-1]], 1)


def _predicted(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each id what its slot held before: twice the id that last came there, plus 1 if the guess was right then."""
    order, goes_on = _runs(slots)
    own = ids.take(order)
    guess, right = np.zeros_like(own), np.zeros_like(own)
    guess[:, 1:] = own[:, :-1] * goes_on[:, 1:]
    right[:, 1:] = (guess == own)[:, :-1] & goes_on[:, 1:]
    held = np.empty_like(own)
    held.reshape(-1)[order] = guess << 1 | right
    return held


def _outcomes(case: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Packed outcomes seen in each id's case before it."""
    order, goes_on = _runs(case)
    own = outcome.take(order)
    total = np.cumsum(own, 1, dtype=np.int64) - own
    # Sums only grow along a row, so the largest one at a run's start is that of the current run.
    total -= np.maximum.accumulate(np.where(goes_on, 0, total), 1)
    seen = np.empty(case.shape, np.int32)
    seen.reshape(-1)[order] = total
    return seen


def _intervals(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id of whole blocks lies in the coding range: its start and its width."""
    last, before = np.zeros_like(ids), np.zeros_like(ids)
    last[:, 1:], before[:, 2:] = ids[:, :-1], ids[:, :-2]
    slots1, slots2 = _contexts(last, before)
    held1, held2 = _predicted(ids, slots1), _predicted(ids, slots2)
    right2, right1 = held2 >> 1 == ids, held1 >> 1 == ids
    outcome = np.where(right2, _RIGHT2, np.where(right1, _RIGHT1, _NEITHER)).astype(np.int32)
    share2, share1, unit = _shares(_outcomes((held2 & 1) << 1 | held1 & 1, outcome))
    start = np.where(right2, 0, np.where(right1, share2, share2 + share1 + starts.take(ids) * unit))
    return start, np.where(right2, share2, np.where(right1, share1, counts.take(ids) * unit))


def _encode_part(ids: np.ndarray, counted: np.ndarray) -> bytes:
    """Ids, of which each occurs ``counted[id]`` times, as independent blocks with each block's length and checksum."""
    # The order-0 table: distinct ids and their frequencies, which add up to 2 to the power BASE.
    values = np.flatnonzero(counted)
    counts = np.maximum(1, counted[values] * ((1 << BASE) - len(values)) // len(ids))
    counts[np.argmax(counts)] += (1 << BASE) - counts.sum()
    lanes = -(-len(ids) // BLOCK)
    grid = np.zeros((lanes, BLOCK), np.int32)
    places = np.cumsum(counted > 0, dtype=np.int32) - 1         # contexts and guesses use the ids' places in the table
    grid.flat[:len(ids)] = places.take(ids)
    starts, counts = (np.cumsum(counts) - counts).astype(np.int32), counts.astype(np.int32)
    start, width = np.empty((2, BLOCK, lanes), np.int32)
    for at in range(0, lanes, 64):      # few blocks at a time stay in the processor's cache
        start[:, at:at + 64], width[:, at:at + 64] = (x.T for x in _intervals(grid[at:at + 64], starts, counts))
    start[len(ids) - BLOCK * lanes + BLOCK:, -1], width[len(ids) - BLOCK * lanes + BLOCK:, -1] = 0, 1 << SHARE   # nothing after the end

    low, span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48)
    digits, moved = [], []          # the top 16 of 48 bits at each step, with any carry above them, and where they left

    def shift(which: np.ndarray) -> None:
        digits.append((low >> 32).astype(np.int32))
        moved.append(which)
        np.copyto(low, (low & 0xFFFFFFFF) << 16, where=which)
        np.copyto(span, span << 16, where=which)

    for step in range(BLOCK):
        grain = span >> SHARE
        low += grain * start[step]
        np.multiply(grain, width[step], out=span)
        while (small := span < 1 << 32).any():
            shift(small)
    for _ in range(3):
        shift(np.ones(lanes, bool))
    moved = np.array(moved).T
    used = moved.sum(1)
    digits = np.array(digits).T[moved].astype(np.int64)
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:-1] += carry[1:]
    crcs = [zlib.crc32(ids[at:at + BLOCK].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK)]
    table = zlib.compress(np.concatenate([np.diff(values, prepend=0), counts]).astype("<u4").tobytes())
    head = np.array([len(ids), len(values), len(table)], "<u4").tobytes()
    return b"".join([head, table, used.astype("<u4").tobytes(), np.array(crcs, "<u4").tobytes(), digits.astype("<u2").tobytes()])


def _decode_part(data: bytes) -> np.ndarray:
    total, distinct, size = np.frombuffer(data, "<u4", 3).tolist()
    values, counts = np.frombuffer(zlib.decompress(data[12:12 + size]), "<u4").astype(np.int64).reshape(2, distinct)
    values, starts = np.cumsum(values), np.cumsum(counts) - counts
    place_of = np.repeat(np.arange(distinct), counts)
    lanes = -(-total // BLOCK)
    used, crcs = np.frombuffer(data, "<u4", 2 * lanes, 12 + size).astype(np.int64).reshape(2, lanes)
    digits = np.append(np.frombuffer(data[12 + size + 8 * lanes:], "<u2").astype(np.int64), np.zeros(4, np.int64))
    read = np.cumsum(used) - used
    code = digits[read] << 32 | digits[read + 1] << 16 | digits[read + 2]
    read += 3
    span = np.full(lanes, 1 << 48)
    slots, cases = np.arange(lanes) * SLOTS, np.arange(lanes) * 4
    held1, held2, seen = (np.zeros(lanes * width, np.int64) for width in (SLOTS, SLOTS, 4))
    last, before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    out = np.zeros((BLOCK, lanes), np.int32)
    end = total - BLOCK * (lanes - 1)
    for step in range(BLOCK if lanes > 1 else end):
        if step == end:             # the last block is shorter
            code, read, span, slots, cases, last, before = (x[:-1] for x in (code, read, span, slots, cases, last, before))
        at1, at2 = _contexts(last, before)
        at1 += slots
        at2 += slots
        guess1, guess2 = held1.take(at1), held2.take(at2)
        case = cases + ((guess2 & 1) << 1 | guess1 & 1)
        known = seen.take(case)
        share2, share1, unit = _shares(known)
        both = share2 + share1
        grain = span >> SHARE
        # Both numbers are below 2 to the power 49, so the quotient of floats has the right whole part.
        at = np.minimum(code / grain, (1 << SHARE) - 1).astype(np.int64)
        own = place_of.take(((at - both) / unit).astype(np.int64), mode="clip")
        start, width = both + starts.take(own) * unit, counts.take(own) * unit
        known += _NEITHER
        held = own << 1
        right = np.flatnonzero(at < both)       # blocks in which a guess was right
        one, two, share = guess1[right], guess2[right], share2[right]
        first = at[right] < share
        found = np.where(first, two, one) >> 1
        own[right], start[right], width[right] = found, np.where(first, 0, share), np.where(first, share, share1[right])
        known[right] += np.where(first, _RIGHT2 - _NEITHER, _RIGHT1 - _NEITHER)
        seen[case] = known
        held[right] = found << 1 | (one >> 1 == found)
        held1[at1] = held
        held[right] = found << 1 | first
        held2[at2] = held
        code = code - grain * start
        span = grain * width
        while (small := span < 1 << 32).any():
            moved = small * 16
            code = code << moved | digits.take(read, mode="clip") * small
            span <<= moved
            read = read + small
        out[step, :len(own)] = own
        last, before = own, last
    ids = values.take(out.T.ravel()[:total], mode="clip")
    for i, crc in enumerate(crcs.tolist()):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {i} is damaged")
    return ids


def encode_frame(ids: np.ndarray) -> bytes:
    """Any number of ids (places in a vocabulary) as parts of at most ``PART``, each with its length in front.

    So the memory needed doesn't grow with the longest document. A part with too
    many different ids for the order-0 table is halved.
    """
    parts, waiting = [], [ids[at:at + PART] for at in range(0, len(ids), PART)][::-1]
    while waiting:
        part = waiting.pop()
        counted = np.bincount(part)
        if np.count_nonzero(counted) > 1 << BASE - 1:
            waiting += [part[len(part) // 2:], part[:len(part) // 2]]
            continue
        data = _encode_part(part, counted)
        parts += [len(data).to_bytes(4, "little"), data]
    return b"".join(parts)


def decode_frame(data: bytes) -> np.ndarray:
    """The ids of a frame; a block whose checksum differs raises ValueError."""
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(data):
        size = int.from_bytes(data[at:at + 4], "little")
        found.append(_decode_part(data[at + 4:at + 4 + size]))
        at += 4 + size
    return np.concatenate(found)


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of all texts, each closed by the end id, in ascending doc_id order (NULL first).

    A NULL or empty text is the end id alone; repeated rows are all written.
    """
    content = tokenizer_json(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def frames(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, most_bytes=FRAME_BYTES)):
            ids, ends = encoder(content).encode(batch.column("text"))
            lengths = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([encode_frame(ids)], pa.binary())],
                names=["part", "frame", "n_ids", "doc_ids", "lengths", "ids"])

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        frames, f"part int, frame int, n_ids long, doc_ids array<{kind}>, lengths array<long>, ids binary").write.parquet(path)


def read_token_store(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a store: (doc_id, start, n_tokens, ids_crc32), and their ids if asked for.

    start counts the ids of all documents before.
    """
    store = spark.read.parquet(path)
    kind = store.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written partition, summed up before the frames are read.
    order = sorted(store.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    part_starts = dict(zip([r.part for r in order], np.cumsum([0] + [r.n for r in order]).tolist()))
    within = store.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("frame", "n_ids"))).alias("sizes"))
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["token_ids"] * with_ids

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in ("part", "frame", "sizes", "lengths", "ids", "doc_ids")}
                before = sum(s["n_ids"] for s in one["sizes"].as_py() if s["frame"] < one["frame"].as_py())
                ids = decode_frame(one["ids"].as_py()).astype("<u4")
                lengths = np.array(one["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                columns = [one["doc_ids"].values, pa.array(part_starts[one["part"].as_py()] + before + ends - lengths), pa.array(lengths),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return store.join(within, "part").mapInArrow(
        documents, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids)


def run_token_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as a token store and list its documents from the files."""
    path = path or scratch_path(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), path)
    return read_token_store(spark, path)
