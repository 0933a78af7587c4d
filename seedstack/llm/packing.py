"""Pack tokenised documents into training sequences of fixed length.

Only texts longer than a sequence are cut.  Pieces are packed best-fit
decreasing: from the longest on, each goes into the open sequence whose free
space it fills most tightly, found through a segment tree over free space.
Packs of ``PACK_PIECES`` pieces are filled side by side.  A pack leaves at most
a few sequences part-full, one in thousands, and its task's memory is bounded.

Null and empty texts still have their end token and so one piece.  Repeated
rows are packed like any others.  Extra columns are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, map_groups, read_table, staged, text_bytes, tokenizer_spec
from seedstack.llm.subwords import encoder_of

CAPACITY = 4096
END_ID = 1
PACK_PIECES = 20_000


class FreeSpace:
    """Open sequences by free space: a segment tree that counts them.

    Leaf ``c`` stands for the sequences with ``c`` free places; an inner node
    holds how many are below it.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        node = free + self.size
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (free space, sequence) of the tightest fit."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        while node:
            self.count[node] -= 1
            node >>= 1
        return free, self.open[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; sequences are numbered from 0."""
    if len(lengths) and (lengths.max() > capacity or lengths.min() < 0):
        raise ValueError(f"pieces must have 0 to {capacity} tokens")
    space, used = FreeSpace(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = space.take_tightest(need)
        if found is None:
            found, used = (capacity, used), used + 1
        free, sequence[i] = found
        offset[i] = capacity - free
        space.add(free - need, int(sequence[i]))
    return sequence, offset


def token_pieces(docs: DataFrame, spec: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' ids with an end token, cut where longer than ``capacity``."""

    def cut(batch: pa.RecordBatch) -> dict:
        doc_ids, rows, parts = batch["doc_id"].to_pylist(), [], []
        for doc_id, ids in zip(doc_ids, encoder_of(spec).encode_each(text_bytes(batch["text"]))):
            ids = np.append(ids, end_id).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append((doc_id, piece, start, len(part)))
                parts.append(part.tobytes())
        doc, piece, start, length = zip(*rows)
        return {"doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids": pa.array(parts, pa.binary())}

    chosen = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return map_batches(chosen, cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, pack_pieces: int = PACK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Other columns than ``length`` are carried along.  ``pieces`` is read twice.
    """
    packs = -(-pieces.count() // pack_pieces) or 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_pack").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    spread = pieces.withColumn("_pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(packs)))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_groups(spread, "_pack", pack, f"{kept}, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, spec: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, spec or tokenizer_spec()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    # One null would turn a whole column of ids into inexact numbers on the way.
    pieces = pieces.withColumns({"has_id": F.col("doc_id").isNotNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})
    packed = pack_best_fit(staged(pieces, "pieces"))
    return packed.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))
