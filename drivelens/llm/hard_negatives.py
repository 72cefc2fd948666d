"""Hard negatives: rows of other labels that score nearly as high as an anchor's best rows of its own label.

Every vector is rotated at random and reduced to its signs; what the signs miss is coded
again, a few times. Each one-bit code is stored with its alignment, the vector's inner
product with it. Bit counts against a finely quantised anchor then estimate the inner
product, and by the Cauchy-Schwarz inequality the uncoded rest bounds the error for
certain. Only rows whose interval can matter are scored, in exact integers.

Anchors and rows are dealt into blocks, and each pair of blocks is one task's work.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.llm.vectors import bounded, matrix
from drivelens.session import ensure_checkpoint_dir

#: One-bit codes per vector, each of what the earlier ones missed, and bits per component of a quantised anchor.
CODES, ANCHOR_BITS = 5, 6

#: Scores of longer components wouldn't fit 64 bits.
TOO_LARGE = 2.0 ** 24

#: Room for rounding in estimates, relative to the lengths of both vectors.
ROUNDING = 1e-9


@lru_cache(maxsize=4)
def rotation(length: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(length, length)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words, padded with zeros."""
    octets = np.packbits(bits, axis=-1)
    octets = np.concatenate([octets, np.zeros((*octets.shape[:-1], -octets.shape[-1] % 8), np.uint8)], axis=-1)
    return np.ascontiguousarray(octets).view(np.uint64)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """(codes, alignments, length, length of the uncoded rest) of each row."""
    rest, root = numbers @ rotation(numbers.shape[1]), np.sqrt(numbers.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        signs = rest > 0
        alignments.append(np.abs(rest).sum(axis=1) / root)
        codes.append(packed(signs))
        rest = rest - np.where(signs, 1.0, -1.0) * (alignments[-1] / root)[:, None]
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(numbers, axis=1), np.linalg.norm(rest, axis=1)


def score_bounds(anchor: np.ndarray, codes: np.ndarray, alignments: np.ndarray, lengths: np.ndarray,
                 rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, most) that the inner product of ``anchor`` with each coded vector can be."""
    turned = anchor @ rotation(len(anchor))
    low, step = turned.min(), max(np.ptp(turned) / (2 ** ANCHOR_BITS - 1), np.finfo(float).tiny)
    levels = np.rint((turned - low) / step).astype(np.int64)
    planes = packed(np.vstack([np.ones(len(levels), bool), (levels >> np.arange(ANCHOR_BITS)[:, None]) & 1 == 1]))
    weights = np.array([low, *(step * 2.0 ** np.arange(ANCHOR_BITS))])
    shared = sum(np.bitwise_count(codes[:, :, None, word] & planes[:, word]).astype(np.float32) for word in range(planes.shape[1]))
    inner = 2 * (shared @ weights) - np.bitwise_count(planes).sum(axis=1) @ weights
    estimate = (inner * alignments).sum(axis=1) / np.sqrt(len(anchor))
    length = np.linalg.norm(anchor)
    error = length * rest + (np.linalg.norm(turned - low - step * levels) + ROUNDING * length) * (lengths + rest)
    return estimate - error, estimate + error


def integers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(vectors))


def _best(anchors: pa.Table, rows: pa.Table, scale: int, count: int, low: int | None) -> pa.Table:
    """For each anchor and each of its ``limits``, the ``count`` best rows of this block.

    Without ``low`` rows of the anchor's label count, and a limit isn't one. Otherwise rows
    of other labels count, if they score from ``low`` per cent of the limit up to it.
    """
    found = {"anchor": [], "limit": [], "row": [], "score": []}
    if len(anchors) and len(rows):
        numbers, ids = integers(rows["vector"], scale), rows["id"]
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks]).dictionary_encode().indices.to_numpy()
        own, labels = labels[:len(anchors)], labels[len(anchors):]
        coded, exact = encode(numbers), numbers.astype(np.int64)
        names, limits = anchors["id"].to_pylist(), anchors["limits"].to_pylist()
        ids = ids.to_pylist()
        for i, anchor in enumerate(integers(anchors["vector"], scale)):
            least, most = score_bounds(anchor, *coded)
            if low is None:
                near = np.flatnonzero(labels == own[i])
                if len(near) > count + 1:  # one of them may be the anchor itself
                    near = near[most[near] >= np.partition(least[near], -count - 1)[-count - 1]]
                near = near[[ids[j] != names[i] for j in near]] if len(near) else near
            else:
                near = np.flatnonzero((labels != own[i]) & (100 * most >= low * min(limits[i])) & (least <= max(limits[i])))
            scores = exact[near] @ anchor.astype(np.int64)
            order = np.lexsort((place[near], -scores))
            near, scores = near[order], scores[order]
            for limit in limits[i]:
                fit = slice(count) if low is None else np.flatnonzero((scores <= limit) & (100 * scores >= low * limit))[:count]
                found["row"] += [ids[j] for j in near[fit]]
                found["score"] += scores[fit].tolist()
                found["anchor"] += [names[i]] * len(scores[fit])
                found["limit"] += [limit] * len(scores[fit])
    kind = rows.schema.field("id").type
    return pa.table({"anchor": pa.array(found["anchor"], kind), "limit": pa.array(found["limit"], pa.int64()),
                     "row": pa.array(found["row"], kind), "score": pa.array(found["score"], pa.int64())})


def _search(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], block: tuple[int, int], scale: int, count: int,
            low: int | None) -> DataFrame:
    """(anchor, limit, rank, row, score): the ``count`` best rows for each limit of each anchor."""
    blocks = [max(1, -(-n // size)) for n, size in zip(counts, block)]
    keys, tasks = ["length", "anchor_block", "row_block"], min(blocks[0] * blocks[1], 20_000)

    def dealt(side: DataFrame, own: int) -> DataFrame:
        names = keys[1:] if own == 0 else keys[:0:-1]
        side = side.toDF(*side.columns)  # columns of its own, though both sides come from one table
        return (side.withColumn("length", F.size("vector")).withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))).repartition(tasks, *keys))

    kind = dict(rows.dtypes)["id"]
    found = dealt(anchors, 0).groupBy(*keys).cogroup(dealt(rows, 1).groupBy(*keys)).applyInArrow(
        lambda a, b: _best(a, b, scale, count, low), f"anchor {kind}, limit bigint, row {kind}, score bigint")
    order = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(table: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, low: int = 80, scale: int = 256, block: tuple[int, int] = (2048, 16384)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    Scores are inner products of the integers ``floor(scale * component)``. An anchor's
    positives are its ``positives`` best other rows of the same label. For each of them come
    the ``negatives`` best rows of another label that score no more than the positive, and
    at least ``low`` per cent of it. Ties go to the smaller id. All rows are searched, and
    the result is exact. ``block`` bounds the anchors and rows that one task holds.

    Rows with a null id or label, a null or empty vector, or a null, non-finite or very large
    component (2^24 / ``scale`` or more) take no part. Vectors of different lengths aren't
    compared. Of rows that repeat an id one takes part. A positive below zero has no
    negatives. Extra columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    vector = F.col(vector_col)
    rows = (table.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & bounded(vector, TOO_LARGE / scale))
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*").checkpoint())
    asking = rows.filter("asks").drop("asks")
    rows = rows.drop("asks")
    counts = asking.count(), rows.count()
    best = _search(asking.withColumn("limits", F.array(F.lit(0).cast("bigint"))), rows, counts, block, scale, positives, None).select(
        F.col("anchor").alias("id"), F.col("row").alias("positive_id"), F.col("score").alias("limit")).checkpoint()
    limited = asking.join(best.groupBy("id").agg(F.collect_set("limit").alias("limits")), "id")
    worst = _search(limited, rows, counts, block, scale, negatives, low)
    return (best.withColumnRenamed("id", "anchor").join(worst, ["anchor", "limit"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row").alias("negative_id"),
                    F.col("limit").alias("positive_score"), F.col("score").alias("negative_score")))
