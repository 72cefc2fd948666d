"""Packing documents into training sequences of several lengths, without padding.

Every document goes to the shortest window length (tier) that holds it; a longer one
first fills windows of the greatest length. A window's gap is filled with the largest
documents of shorter tiers that fit, and at last with the start of a short document, whose
rest is packed later. So each window is full. Windows of one tier are then dealt to training
steps with equal tokens and near equal attention costs.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.llm.tokens import read_tokenizer, token_groups

#: Window lengths, tokens per training step, and tokens packed together by one task.
TIERS, STEP_TOKENS, GROUP_TOKENS = (512, 1024, 2048, 4096), 65_536, 4_000_000


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that hold every token of the documents once.

    All windows are as long as a tier, but for the last tokens: they fill windows whose
    lengths are powers of two.
    """
    longest = tiers[-1]
    windows = [[(doc, start, longest)] for doc, n in enumerate(lengths) for start in range(0, n - longest + 1, longest)]
    pool = sorted((n % longest, doc, n - n % longest) for doc, n in enumerate(lengths) if n % longest)
    while pool:
        length, doc, start = pool.pop()
        gap = next(t for t in tiers if t >= length) - length
        window = [(doc, start, length)]
        while gap and pool:
            fits = bisect_right(pool, (gap, len(lengths), 0)) - 1
            length, doc, start = pool.pop(max(fits, 0))
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            window.append((doc, start, length))
            gap -= length
        windows += [window] if not gap else cut_to_powers(window)
    return windows


def cut_to_powers(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a window that nothing is left to fill into windows whose lengths are powers of two."""
    windows, room = [], 0
    rest = sum(length for _, _, length in window)
    for doc, start, length in window:
        while length:
            if not room:
                room = 1 << (rest.bit_length() - 1)
                windows.append([])
            part = min(length, room)
            windows[-1].append((doc, start, part))
            start, length, room, rest = start + part, length - part, room - part, rest - part
    return windows


def balanced_steps(windows: list[list[tuple[int, int, int]]], step_tokens: int) -> list[int]:
    """A training step for each window: one tier and ``step_tokens`` per step, and near equal sums of squared lengths."""
    tiers: dict[int, list[tuple[int, int]]] = {}
    for at, window in enumerate(windows):
        lengths = [length for _, _, length in window]
        tiers.setdefault(sum(lengths), []).append((sum(n * n for n in lengths), at))
    steps, first = [0] * len(windows), 0
    for tier, members in sorted(tiers.items()):
        count = -(-len(members) * tier // step_tokens)
        for rank, (_, at) in enumerate(sorted(members, reverse=True)):
            turn, place = divmod(rank, count)
            steps[at] = first + (place if turn % 2 == 0 else count - 1 - place)
        first += count
    return steps


def _pack(definition: str, end: int, tiers: tuple[int, ...], step_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = step = TaskContext.get().partitionId() << 36
        for names, documents in token_groups(batches, definition, end, GROUP_TOKENS):
            windows = pack([len(d) for d in documents], tiers)
            steps = balanced_steps(windows, step_tokens)
            rows = [(doc, start, length, sequence + at, offset, step + steps[at])
                    for at, window in enumerate(windows)
                    for (doc, start, length), offset in zip(window, np.cumsum([0, *(n for _, _, n in window)]).tolist())]
            doc, start, length, at, offset, steps_at = (np.array(c, np.int64) for c in zip(*rows))
            id_of = pa.chunked_array(names).combine_chunks()
            sizes = np.array([len(d) for d in documents])
            for low in range(0, len(rows), 2000):
                part = slice(low, low + 2000)
                yield pa.record_batch({
                    "id": id_of.take(pa.array(doc[part])), "start": start[part], "length": length[part],
                    "ids": pa.array([documents[d][s:s + n].astype("<u4").tobytes() for d, s, n, *_ in rows[part]], pa.binary()),
                    "doc_tokens": sizes[doc[part]], "sequence_id": at[part], "offset": offset[part], "step_id": steps_at[part]})
            sequence, step = sequence + len(windows), step + max(steps) + 1

    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = 2,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """(id, start, length, ids, doc_tokens, sequence_id, offset, step_id): one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers; each document
    ends with the id ``end``. ``tokenizer`` is the path of a tokenizer file. Documents are
    packed where they are read, some million tokens at a time, so nothing is shuffled and
    an input partition that is read again is packed alike.

    A null or empty text is a document of its end id alone. Null ids and repeated rows are
    packed like others. Extra columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(
        _pack(read_tokenizer(tokenizer), end, tiers, step_tokens),
        f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, step_id bigint",
    ).withColumnRenamed("id", id_col)
