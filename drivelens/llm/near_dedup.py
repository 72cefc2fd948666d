"""Near-duplicate documents by weighted minhash signatures of their word shingles.

A document is the weighted set of its five-word shingles, each weighing as often as it
occurs. Every shingle owns a region as wide as its weight, on which a fixed random rain of
darts falls; a dart has a rank and one of the signature's coordinates, and each coordinate
keeps the dart that came first. Only the darts up to a rank that the document's total
weight sets are thrown, so the work hardly depends on the signature's length. Two
documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Documents that agree in all coordinates of a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from drivelens.llm.words import mix, shingles, slices, word_hashes
from drivelens.operators.components import connected_components
from drivelens.session import ensure_checkpoint_dir

#: Bytes of text whose shingles are held in memory at once (one longer text is held whole).
SLICE_BYTES = 2_000_000


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int,
                    size: int) -> np.ndarray:
    """Weighted minhash signatures, one row of ``size`` ranks per set.

    ``elements`` are 64-bit hashes, ``weights`` positive numbers and ``sets`` the number of
    the set that each belongs to. A set without elements gets a row of infinities. Equal
    ranks mean the same dart.
    """
    strips = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), strips)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(weights[at] - layer, 1.0)
    seeds, owner = mix(elements[at] ^ mix(layer.astype(np.uint64))), sets[at]
    total = np.bincount(sets, weights, n_sets)
    darts = size * np.log(size) + 2 * size  # leaves a coordinate empty about once in e * e * size sets
    reach = darts / np.maximum(total, 1e-300)
    first = np.full(n_sets * size, np.inf)
    while len(seeds):
        state, rank, own, wide = seeds, np.zeros(len(seeds)), owner, width
        while len(state):
            state = mix(state)
            rank = rank - np.log(((state >> np.uint64(11)) + 0.5) * 2.0 ** -53)
            near = rank <= reach[own]
            state, rank, own, wide = state[near], rank[near], own[near], wide[near]
            place = mix(~state)
            hit = (place & np.uint64(0xFFFFFFFF)) < wide * 2.0 ** 32
            coordinate = ((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            np.minimum.at(first, own[hit] * size + coordinate[hit].astype(np.int64), rank[hit])
        short = np.isinf(first.reshape(n_sets, size)).any(axis=1)
        reach[short] *= 2
        again = short[owner]
        seeds, owner, width = seeds[again], owner[again], width[again]
    return first.reshape(n_sets, size)


def counted(hashes: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, set) pairs, ordered by set, with how often each occurs."""
    order = np.lexsort((hashes, sets))
    hashes, sets = hashes[order], sets[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
    starts = np.flatnonzero(new)
    return hashes[starts], np.diff(np.append(starts, len(hashes))), sets[starts]


def _sketch(words: int, bands: int, rows: int):
    """Arrow batches of (id, text) to (id, content digest, band keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                hashes, counts, sets = counted(*shingles(*word_hashes(texts), words))
                first = dart_signatures(hashes, counts.astype(float), sets, len(texts), bands * rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
                ranks = first.view(np.uint64).reshape(len(texts), bands, rows)
                for i in range(rows):
                    keys = mix(keys ^ ranks[:, :, i])
                worded = np.isfinite(first[:, 0])
                digests = [xxhash.xxh3_128_digest(t) if w else None for t, w in zip(texts.to_pylist(), worded)]
                offsets = np.concatenate([[0], np.cumsum(worded * bands)]).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(done, len(texts)),
                    "content": pa.array(digests, pa.binary()),
                    "bands": pa.ListArray.from_arrays(offsets, keys[worded].ravel().view(np.int64))})
                done += len(texts)

    return run


def occurrences(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(elements, offsets): the n-th occurrence of a shingle in a text is an element of its own.

    The weighted Jaccard similarity of two texts is the plain one of their elements.
    """
    hashes, counts, text = counted(*shingles(*word_hashes(texts), words))
    at = np.repeat(np.arange(len(hashes)), counts)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    ends = np.cumsum(np.bincount(text[at], minlength=len(texts)))
    return mix(hashes[at] ^ mix(layer.astype(np.uint64))), np.concatenate([[0], ends])


def linked(members: list[np.ndarray], threshold: float) -> np.ndarray:
    """Labels of the connected components when texts of ``threshold`` similarity are linked.

    Texts that are already connected are not compared again.
    """
    sizes = np.array([len(m) for m in members])
    ends = np.cumsum(sizes)
    distinct, codes = np.unique(np.concatenate(members), return_inverse=True)
    label, marked = np.arange(len(members)), np.zeros(len(distinct), bool)
    for i in range(len(members) - 1):
        if (label[i + 1:] == label[i]).all():
            continue
        own = codes[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        marked[own] = False
        close = shared >= threshold * (sizes[i] + sizes[i + 1:] - shared) - 1e-9
        label[np.isin(label, label[i + 1:][close])] = label[i]
    return label


def _bucket_links(words: int, threshold: float, kind: pa.DataType):
    """Arrow batches of (bucket, id, text), ordered by bucket, to links (a, b) between ids.

    Each member is linked to the smallest member of its component in the bucket, so a
    bucket gives fewer links than it has members.
    """

    def links(ids: list, members: list[np.ndarray]) -> list[tuple]:
        smallest: dict = {}
        label = linked(members, threshold).tolist() if len(ids) > 1 else [0]
        for i, at in zip(ids, label):
            smallest[at] = min(i, smallest.get(at, i))
        return [(i, smallest[at]) for i, at in zip(ids, label) if i != smallest[at]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, members, found = None, [], [], []
        for batch in batches:
            keys, names, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for texts in slices(batch.column(2), SLICE_BYTES):
                elements, offsets = occurrences(texts, words)
                for i in range(len(texts)):
                    if keys[done + i] != bucket:
                        found += links(ids, members) if ids else []
                        bucket, ids, members = keys[done + i], [], []
                    ids.append(names[done + i])
                    members.append(elements[offsets[i]:offsets[i + 1]])
                done += len(texts)
        found += links(ids, members) if ids else []
        yield pa.record_batch({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                          words: int = 5, bands: int = 24, rows: int = 6, block: int = 512) -> DataFrame:
    """(id, group_id) for every row of ``docs``: the smallest id among its near duplicates.

    Groups are the connected components of the pairs with a weighted Jaccard similarity of
    ``threshold`` or more. With 24 bands of 6 coordinates a pair at 0.8 shares a band with
    probability 0.9993, one at 0.9 always in practice. Texts are compared by lower-cased,
    white-space separated words; one with fewer than ``words`` words is a single shingle.

    Every bucket is compared completely. One with more than ``block`` members is dealt out
    as pairs of blocks, and of several buckets with the same members one is compared.

    Null, empty and blank texts have no words and are groups of their own. Equal texts are
    one group, and only one of them is compared further. Rows with one id are one document;
    a row with a null id gets its group's smallest known id, or null. Extra columns are
    ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(texts.dtypes)["id"]
    sketches = texts.mapInArrow(_sketch(words, bands, rows), f"id {kind}, content binary, bands array<bigint>").checkpoint()
    classes = sketches.filter("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("rep"))
    members = (sketches.join(classes.select(F.col("rep").alias("id"), "content"), ["id", "content"], "left_semi")
               .select("id", F.explode("bands").alias("band")).distinct())
    buckets = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
               .filter("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = (members.join(buckets.select("band", blocks.alias("blocks")), "band")
             .withColumn("own", F.pmod(F.xxhash64("id", "band"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .filter("own <> other OR blocks = 1")
             .select("id", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    arrow = to_arrow_type(texts.schema["id"].dataType)
    links = (dealt.join(texts, "id").select("bucket", "id", "text").repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_bucket_links(words, threshold, arrow), f"a {kind}, b {kind}"))
    groups = connected_components(links).select(F.col("node").alias("rep"), "component")
    return (sketches.select("id", "content").join(classes, "content", "left").join(groups, "rep", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "rep", "id").alias("group_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate group, all columns kept.

    Of rows that repeat an id one stays. Rows with a null id can't be named as members of a
    group; they stay, but equal texts among them once. See :func:`near_duplicate_groups`.
    """
    known = docs.filter(F.col(id_col).isNotNull())
    groups = near_duplicate_groups(known, id_col, text_col, **options)
    kept = groups.filter(F.col(id_col) == F.col("group_id")).select(id_col).distinct()
    nameless = docs.filter(F.col(id_col).isNull()).dropDuplicates([text_col])
    return known.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns).unionByName(nameless)
