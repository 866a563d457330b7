"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are cut only where they exceed a sequence. The pieces are dealt at
random into groups of bounded size, and each group is packed by best-fit
decreasing: the longest piece first, always into the fullest sequence that
still has room. A segment tree over the remaining capacities finds that
sequence in logarithmic time. A group wastes at most part of one sequence in
excess of a packing of all pieces at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import ROW, map_texts, numbered
from .tokens import encoder, tokenizer_json


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by best-fit decreasing."""
    leaves = 1 << capacity.bit_length()
    open_bins = [0] * (2 * leaves)          # per tree node, the open sequences below it
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            open_bins[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = need + leaves
        while node > 1 and not open_bins[node]:     # climb to the next subtree on the right that has a sequence
            while node & 1:
                node >>= 1
            node = node + 1 if node else 1
        if node > 1:
            while node < leaves:
                node = 2 * node if open_bins[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = by_room[room].pop()
            change(room, -1)
        else:
            room, chosen = capacity, used
            used += 1
        sequence[i], offset[i] = chosen, capacity - room
        by_room[room - need].append(chosen)
        change(room - need, 1)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token pieces of whole texts: (doc_id, piece, start, length, ids_crc32), and ids if asked for.

    Every document ends with the end id, so a NULL or empty text is one piece
    of one id. Only documents longer than ``capacity`` have several pieces.
    """
    content = tokenizer_json(tokenizer)

    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = encoder(content).encode(part.column("text"))
        begins = np.concatenate([[0], ends[:-1]])
        count = -(-(ends - begins) // capacity)
        row = np.repeat(np.arange(len(ends)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = begins[row] + number * capacity
        end = np.minimum(begin + capacity, ends[row])
        wide = ids.astype("<u4")
        crc = [zlib.crc32(wide[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        columns = [part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(number * capacity),
                   pa.array(end - begin), pa.array(crc, pa.int64())]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(wide)), pa.int32()), pa.array(wide.astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), piece,
                     f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 100_000) -> DataFrame:
    """Place pieces (column ``length``, at most ``capacity``) into sequences: adds sequence_id and offset.

    ``group_rows`` bounds the pieces packed together in one task; all that a
    task holds of them is a number and a length.
    """
    pieces = numbered(pieces)
    groups = max(1, -(-pieces.count() // group_rows))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return pd.DataFrame({ROW: group[ROW], "sequence_id": (int(group["part"].iloc[0]) << 40) + sequence, "offset": offset})

    placed = pieces.select(ROW, "length", F.pmod(F.xxhash64(ROW), F.lit(groups)).alias("part")).groupBy("part") \
        .applyInPandas(place, f"{ROW} long, sequence_id long, offset long")
    return pieces.join(placed, ROW).drop(ROW)


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Repeated rows are packed as often as they occur.
    """
    return pack(token_pieces(docs, capacity, tokenizer), capacity)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
