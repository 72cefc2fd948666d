"""Packed token matrices: best-fit-decreasing packing into rows of one length.

Documents are taken from the longest to the shortest, each into the fullest row that still
has room. A segment tree over the possible amounts of room finds that row in logarithmic
time. Documents longer than a row are split without losing a token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.llm.tokens import read_tokenizer, token_groups

#: Tokens packed together by one task.
GROUP_TOKENS = 4_000_000


class RoomTree:
    """The rows by their room; a segment tree tells which amounts of room occur."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.held = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the smallest room of ``least`` or more."""
        node = self.leaves + least
        while not self.held[node]:
            while node & 1:  # a right child: what lies to its right hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.held[node] += by
            node >>= 1


def best_fit(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Rows of pieces (document, start, length) of at most ``size`` tokens that hold every token once."""
    pieces = [(min(size, n - start), doc, start) for doc, n in enumerate(lengths) for start in range(0, n, size)]
    rows, tree = [], RoomTree(size)
    for length, doc, start in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        row, room = tree.take(length) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append((doc, start, length))
        tree.put(row, room - length)
    return rows


def _matrices(definition: str, end: int, size: int, pad: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, place = TaskContext.get().partitionId() << 36, "<u2" if size <= 1 << 16 else "<u4"
        for names, documents in token_groups(batches, definition, end, GROUP_TOKENS):
            id_of = pa.chunked_array(names).combine_chunks()
            packed = best_fit([len(d) for d in documents], size)
            for low in range(0, len(packed), 500):
                part = packed[low:low + 500]
                ids, positions = np.full((len(part), size), pad, "<u4"), np.zeros((len(part), size), place)
                for i, row in enumerate(part):
                    at = 0
                    for doc, start, n in row:
                        ids[i, at:at + n] = documents[doc][start:start + n]
                        positions[i, at:at + n] = np.arange(n)
                        at += n
                counts = np.cumsum([0, *map(len, part)]).astype(np.int32)
                yield pa.record_batch({
                    "sequence_id": np.arange(sequence + low, sequence + low + len(part)),
                    "ids": pa.array([r.tobytes() for r in ids], pa.binary()),
                    "positions": pa.array([r.tobytes() for r in positions], pa.binary()),
                    "cumulative_lengths": pa.array([np.cumsum([0, *(n for _, _, n in row)]).tolist() for row in part], pa.list_(pa.int32())),
                    "documents": pa.ListArray.from_arrays(counts, id_of.take(pa.array([d for row in part for d, _, _ in row]))),
                    "starts": pa.ListArray.from_arrays(counts, pa.array([s for row in part for _, s, _ in row], pa.int64()))})
            sequence += len(packed)

    return run


def packed_matrices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = 2,
                    size: int = 2048, pad: int = 0) -> DataFrame:
    """One row per packed sequence of ``size`` tokens, ready to be written as Parquet or binary files.

    ``ids`` are little-endian 32-bit integers, and so are ``positions`` in sequences of more
    than 65,536 tokens, else they have 16 bits; they restart at 0 with every segment. ``cumulative_lengths`` holds 0 and the end of each segment; what follows
    the last is padding (``pad``). ``documents`` and ``starts`` tell each segment's document
    and where in its tokens the segment begins.

    Each document ends with the id ``end``; a null or empty text is that id alone. Null ids
    and repeated rows are packed like others. Extra columns are ignored. An empty table
    gives an empty result. Documents are packed where they are read, without a shuffle.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(
        _matrices(read_tokenizer(tokenizer), end, size, pad),
        f"sequence_id bigint, ids binary, positions binary, cumulative_lengths array<int>, documents array<{kind}>, starts array<bigint>")
