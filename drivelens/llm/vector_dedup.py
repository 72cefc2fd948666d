"""Near-duplicate vectors by randomly rotated binary codes with correction factors.

A unit vector is rotated at random and reduced to its signs. The stored factor, the inner
product of the vector with its own code, turns a code's inner product with another vector
into an unbiased estimate of the true one, with a known spread. Vectors that share a byte
of their codes meet in a bucket; only pairs whose estimate can reach the threshold within
its confidence bounds are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from drivelens.llm.vectors import comparable, matrix
from drivelens.operators.components import connected_components
from drivelens.session import ensure_checkpoint_dir

#: Spread that bounds an estimate: it is wrong about once in a million pairs.
SPREAD = 5.0


def rotations(length: int, bits: int, seed: int = 3) -> np.ndarray:
    """Random orthogonal matrices side by side, with ``bits`` columns or more."""
    random = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(random.normal(size=(length, length)))[0] for _ in range(-(-bits // length))])


def encode(unit: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, factors) of unit vectors: ``tables`` bytes of signs, and the correction factor of the first rotation."""
    turned = unit @ rotations(unit.shape[1], 8 * tables)
    first = turned[:, :unit.shape[1]]
    return np.packbits(turned[:, :8 * tables] > 0, axis=1), np.abs(first).sum(axis=1) / np.sqrt(unit.shape[1])


def may_reach(unit: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs whose inner product may be ``threshold`` or more, judged from either vector's code."""
    length = unit.shape[1]
    turned = unit @ rotations(length, length)
    estimate = np.where(turned > 0, 1.0, -1.0) @ turned.T / (np.sqrt(length) * factors[:, None])
    bound = SPREAD * np.sqrt(np.maximum(1 - factors ** 2, 0) / max(length - 1, 1)) / factors
    reach = estimate + bound[:, None] >= threshold - 1e-9
    return reach & reach.T


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the numbers 0 to ``n`` - 1 that each reaches through the links between ``a`` and ``b``."""
    least = np.arange(n)
    while (apart := least[a] != least[b]).any():
        one, other = least[a[apart]], least[b[apart]]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        least = least[least]
    return least


def _encode(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            codes = np.zeros((len(vectors), tables), np.uint8)
            factors, lengths = np.zeros(len(vectors)), np.diff(vectors.offsets.to_numpy())
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points = matrix(vectors.take(pa.array(rows)))
                codes[rows], factors[rows] = encode(points / np.linalg.norm(points, axis=1, keepdims=True), tables)
            yield pa.record_batch([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors)],
                                  names=[*batch.schema.names, "code", "factor"])

    return run


def _compare(kind: pa.DataType, tables: int, threshold: float):
    """Arrow batches of bucket members, ordered by bucket, to (id, links, smallest id of its component in the bucket)."""

    def links(rows: pa.Table) -> pa.RecordBatch | None:
        points = matrix(rows["vector"])
        unit, factors = points / np.linalg.norm(points, axis=1, keepdims=True), rows["factor"].to_numpy()
        block, weight = rows["block"].to_numpy(), rows["weight"].to_numpy()
        pairs = may_reach(unit, factors, threshold) & np.tri(len(unit), k=-1, dtype=bool).T
        if rows["cross"][0].as_py():
            pairs &= block[:, None] != block
        left, right = [], []
        for i in np.flatnonzero(pairs.any(axis=1)):
            others = np.flatnonzero(pairs[i])
            others = others[unit[others] @ unit[i] >= threshold]
            left.append(np.full(len(others), i))
            right.append(others)
        a, b = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64) for side in (left, right))
        if not len(a):
            return None
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(-1, tables)
        new = (codes[a] == codes[b]).argmax(axis=1) == rows["table"][0].as_py()  # else an earlier table has counted the pair
        found = np.bincount(a[new], weight[b[new]], len(unit)) + np.bincount(b[new], weight[a[new]], len(unit))
        ids = rows["id"].to_pylist()
        rank = np.argsort(np.argsort(np.array(ids)))
        least = smallest_linked(len(unit), rank[a], rank[b])[rank]
        by_rank, some = sorted(ids), np.unique(np.concatenate([a, b])).tolist()
        return pa.record_batch({"id": pa.array([ids[i] for i in some], kind), "links": pa.array(found[some].astype(np.int64)),
                                "least": pa.array([by_rank[least[i]] for i in some], kind)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
            for low, high in zip(cuts, cuts[1:]):
                if keys[low] != bucket:
                    found = links(pa.Table.from_batches(held)) if sum(map(len, held)) > 1 else None
                    if found:
                        yield found
                    bucket, held = keys[low], []
                held.append(batch.slice(low, high - low))
        found = links(pa.Table.from_batches(held)) if sum(map(len, held)) > 1 else None
        if found:
            yield found

    return run


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = 0.93, tables: int = 24, block: int = 512) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``table``.

    Two rows are linked when their labels are equal and their cosine is ``threshold`` or
    more. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id
    reachable through links, and one row of each component is kept. A pair meets in one of
    24 tables with probability 0.99998 at a cosine of 0.93, more above it. Buckets with more
    than ``block`` vectors are compared as pairs of blocks.

    Vectors that are null or zero, or hold null or non-finite components, link with nothing,
    nor do rows with a null label. Equal vectors of a label are linked and compared with
    others once. Vectors of different lengths aren't compared. Ids are unique; a row with a
    null id links with nothing. Extra columns are ignored. An empty table gives an empty
    result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.filter(comparable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
    types = dict(distinct.dtypes)
    coded = distinct.select("id", "label", "vector", "weight").mapInArrow(
        _encode(tables), f"id {types['id']}, label {types['label']}, vector {types['vector']}, weight bigint, code binary, factor double").checkpoint()
    byte = F.substring("code", F.col("table") + 1, F.lit(1))
    met = coded.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))).withColumn(
        "key", F.xxhash64("label", F.size("vector"), "table", byte))
    crowded = met.groupBy("key").count().filter(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = (met.join(crowded, "key", "left").fillna(1, ["blocks"])
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("bucket", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))))
    # A block pair with itself is one bucket; its cross pairs lie in the buckets of two blocks.
    dealt = dealt.withColumn("cross", F.col("block") != F.col("other"))
    kind = to_arrow_type(rows.schema["id"].dataType)
    found = (dealt.select("bucket", "table", "id", "vector", "weight", "code", "factor", "block", "cross")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_compare(kind, tables, threshold), f"id {types['id']}, links bigint, least {types['id']}").checkpoint())
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    judged = (distinct.select("label", "vector", F.col("id").alias("first"), "weight").join(counts, "first", "left")
              .join(groups.withColumnRenamed("node", "first"), "first", "left")
              .select("label", "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    linked = usable.join(judged, ["label", "vector"]).select("id", "n_links", "component_id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
