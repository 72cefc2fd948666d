"""Passages that repeat across or within documents, found by exact comparison of word windows.

Each window belongs to the bucket of its minimiser, the phrase in it with the smallest
hash. Neighbouring windows mostly share their minimiser, so they travel to its bucket as
one packed string instead of one by one. Equal windows have equal minimisers and meet
there, where sorting brings them together. Places of minimisers are counted first, and
windows whose minimiser occurs only once stay at home.

Repeats within a slice of documents are settled before anything travels, so a passage that
very many documents hold reaches its bucket once per slice. What a bucket can't settle in
bounded memory, because too many different windows share a phrase, is dealt out again by
longer phrases, at last by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelens.llm.words import mix, slices, split_words
from drivelens.session import ensure_checkpoint_dir

#: Multiplier of the rolling hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of text that are cut to their kept words at once.
KEEP_BYTES = 4_000_000

#: Columns between steps. A row without text is a passage to remove, words ``start`` to ``stop`` of a document.
COLUMNS = ["key", "id", "version", "start", "stop", "text"]


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, from the hashes of the words."""
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
    count = max(0, len(words) - size + 1)
    return mix((before[size:size + count] - before[:count]) * powers(INVERSE, count))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:max(0, len(values) - step)], values[step:])
        width += step
    return values


def first_equal(hashes: np.ndarray, words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """For each window, the number of the first one with the same words.

    Window i has the hash ``hashes[i]`` and the words from ``at[i]`` on. Equal hashes only
    propose: windows that differ from the first of their hash are compared again apart.
    """
    first, left = np.arange(len(at)), np.arange(len(at))
    while len(left):
        order = left[np.argsort(hashes[left], kind="stable")]
        starts = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        leader = order[starts][np.cumsum(starts) - 1]
        repeat = np.flatnonzero(order != leader)
        equal = np.ones(len(repeat), bool)
        for i in range(size):
            equal &= words[at[order[repeat]] + i] == words[at[leader[repeat]] + i]
        first[order[repeat[equal]]] = leader[repeat[equal]]
        left = np.sort(order[repeat[~equal]])
    return first


class Windows:
    """All windows of ``size`` words in ``rows`` (id, version, start, text), which are put in the order of id and start.

    ``start`` is the place of a row's first word in its document. ``key`` is each window's
    minimiser, and ``repeated`` tells whether its words also start earlier in these rows.
    """

    def __init__(self, rows: pa.Table, size: int, phrase: int):
        self.size = size
        self.rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("start", "ascending")]))
        texts = self.rows["text"].combine_chunks()
        self.words, self.distinct, offsets = split_words(texts)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.distinct), np.uint64, len(self.distinct))[self.words]
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        self.row = np.repeat(np.arange(len(texts)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.at = offsets[self.row] + inside
        self.start = self.rows["start"].to_numpy()[self.row] + inside
        self.key = sliding_minimum(rolling_hashes(hashes, phrase), size - phrase + 1)[self.at].astype(np.int64)
        first = first_equal(rolling_hashes(hashes, size)[self.at], self.words, self.at, size)
        ids = self.rows["id"].combine_chunks().dictionary_encode().indices.to_numpy()[self.row]
        self.repeated = (ids[first] != ids) | (self.start[first] != self.start)

    def runs(self, chosen: np.ndarray, split: bool) -> tuple[np.ndarray, np.ndarray]:
        """(first window, number of words) of each run of neighbouring chosen windows, cut where the minimiser changes if ``split``."""
        at = np.flatnonzero(chosen)
        row, word, key = self.row[at], self.at[at], self.key[at]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 1) | (np.diff(row) != 0) | (split & (np.diff(key) != 0))])[:len(at)])
        return at[first], np.diff(first, append=len(at)) + self.size - 1

    def places(self, first: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Runs as (key, id, version, start, stop, row_start); the last tells the row of a document that is in several."""
        source = self.rows.select(["id", "version", "start"]).take(self.row[first])
        start = self.start[first]
        return pa.table([pa.array(keys), source["id"], source["version"], pa.array(start), pa.array(start + lengths), source["start"]],
                        names=[*COLUMNS[:5], "row_start"])

    def repeats(self) -> pa.Table:
        """Places of repeated windows, under keys that spread them and are the same when a lost slice is read again."""
        first, lengths = self.runs(self.repeated, False)
        slice_hash = np.uint64(xxhash.xxh3_64_intdigest(self.rows["version"].to_numpy().tobytes()))
        return self.places(first, lengths, mix(np.arange(len(first)).astype(np.uint64) + slice_hash).astype(np.int64))

    def packed(self, chosen: np.ndarray) -> pa.Table:
        """Chosen windows as rows of :data:`COLUMNS`, one string for neighbours that share a minimiser."""
        first, lengths = self.runs(chosen, True)
        return self.places(first, lengths, self.key[first]).set_column(5, "text", pack(self.words, self.distinct, self.at[first], lengths))


def pack(words: np.ndarray, distinct: list[str], first: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of words, given by place and length, as strings."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    chosen = words[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
    flat = pa.DictionaryArray.from_arrays(pa.array(chosen), pa.array(distinct, pa.string())).dictionary_decode()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")


def without_text(places: pa.Table) -> pa.Table:
    return places.set_column(5, "text", pa.nulls(len(places), pa.string()))


def _place(size: int, phrase: int, slice_bytes: int):
    """Texts to the places of their windows: those that stand earlier in the slice, and the others by minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), slice_bytes):
                windows = Windows(pa.Table.from_batches([batch.slice(done, len(texts))]), size, phrase)
                done += len(texts)
                first, lengths = windows.runs(~windows.repeated, True)
                for places, repeated in (windows.repeats(), True), (windows.places(first, lengths, windows.key[first]), False):
                    yield from places.append_column("repeated", pa.array(np.full(len(places), repeated))).to_batches()

    return run


def _pack(slice_bytes: int):
    """Texts with places in them to rows of :data:`COLUMNS`: packed strings, and null for windows known as repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), slice_bytes):
                part = batch.slice(done, len(texts))
                done += len(texts)
                words, distinct, offsets = split_words(texts)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("places")).to_numpy(zero_copy_only=False))
                places = part.column("places").flatten()
                start, stop = (places.field(name).to_numpy() for name in ("start", "stop"))
                repeated = places.field("repeated")
                lengths = np.where(repeated.to_numpy(zero_copy_only=False), 0, stop - start)
                packed = pack(words, distinct, offsets[row] + start - part.column("row_start").to_numpy()[row], lengths)
                source = part.select(["id", "version"]).take(pa.array(row))
                yield pa.record_batch([places.field("key"), source["id"], source["version"], places.field("start"), places.field("stop"),
                                       pc.if_else(repeated, None, packed)], names=COLUMNS)

    return run


def _settle(size: int, phrase: int, slice_bytes: int):
    """Packed windows, ordered by bucket, to removed passages and to the windows of buckets that hold too many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        crowded = None

        def judged(rows: pa.Table) -> tuple[pa.Table, Windows]:
            windows = Windows(rows, size, phrase)
            return without_text(windows.repeats()), windows

        def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if len(rows):
                removed, windows = judged(rows)
                yield from removed.to_batches()
                if crowded is not None:
                    yield from windows.packed(~windows.repeated & (windows.key == crowded)).to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.filter(pc.is_null(rows["text"])).to_batches()
            held.append(rows.filter(pc.is_valid(rows["text"])))
            if sum(part["text"].nbytes for part in held) < slice_bytes:
                continue
            rows = pa.concat_tables(held)
            keys = rows["key"].to_numpy()
            last = keys[-1]
            whole = int(np.searchsorted(keys, last))
            yield from settle(rows.slice(0, whole))
            held = [rows.slice(whole)]
            if held[0]["text"].nbytes >= slice_bytes / 2:  # one bucket: only the first of equal windows are needed further
                removed, windows = judged(held[0])
                yield from removed.to_batches()
                kept = windows.packed(~windows.repeated)
                held = [kept]
                if kept["text"].nbytes >= slice_bytes / 4 and phrase < size:
                    yield from kept.to_batches()
                    crowded, held = last, []
        if held:
            yield from settle(pa.concat_tables(held))

    return run


def windows_to_compare(rows: DataFrame, size: int, phrase: int, slice_bytes: int) -> DataFrame:
    """Packed windows whose minimiser occurs in several places, and passages that a slice knows as repeated, as :data:`COLUMNS`.

    Most phrases of a corpus occur once. Places are a fraction of the text, so they are
    counted first, and only strings that can meet an equal one are packed.
    """
    kind = dict(rows.dtypes)["id"]
    places = rows.select("id", "version", "start", "text").mapInArrow(
        _place(size, phrase, slice_bytes),
        f"key bigint, id {kind}, version bigint, start bigint, stop bigint, row_start bigint, repeated boolean")
    met = places.withColumn("places", F.count("*").over(Window.partitionBy("key"))).filter("repeated OR places > 1")
    by_row = met.groupBy("id", "version", "row_start").agg(F.collect_set(F.struct("key", "start", "stop", "repeated")).alias("places"))
    return rows.withColumnRenamed("start", "row_start").join(by_row, ["id", "version", "row_start"]).select(
        "id", "version", "row_start", "text", "places").mapInArrow(
        _pack(slice_bytes), f"key bigint, id {kind}, version bigint, start bigint, stop bigint, text string")


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """DataFrames built inside free their shuffle files as soon as an action on them ends, and not at some later collection of garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def repeated_spans(docs: DataFrame, size: int, slice_bytes: int, phrases: tuple[int, ...] = (6, 12)) -> DataFrame:
    """(id, version, start, stop): words covered by windows that also start earlier, for ``docs`` (id, version, start, text).

    Minimisers are phrases of the given lengths in turn, as long as buckets are left that hold too much.
    """
    spans, rows = None, docs
    for phrase in (*phrases, size):
        with shuffles_removed_after_use(docs.sparkSession):
            packed = windows_to_compare(rows, size, phrase, slice_bytes)
            settled = packed.repartition("key").sortWithinPartitions("key").mapInArrow(_settle(size, phrase, slice_bytes), packed.schema).checkpoint()
        found = settled.filter("text IS NULL").select("id", "version", "start", "stop")
        spans = found if spans is None else spans.unionByName(found)
        rows = settled.filter("text IS NOT NULL").select("id", "version", "start", "text")
        if rows.isEmpty():
            break
    return spans


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, spans) to (id, n_words, n_removed, text without the spans)."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), KEEP_BYTES):
            part = batch.slice(done, len(texts))
            done += len(texts)
            words, distinct, offsets = split_words(texts)
            spans = part.column("spans")
            row = np.repeat(np.arange(len(part)), pc.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, offsets[row] + flat.field("start").to_numpy(), 1)
            np.add.at(edges, offsets[row] + flat.field("stop").to_numpy(), -1)
            kept = np.cumsum(edges)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
            flat = pa.DictionaryArray.from_arrays(pa.array(words[kept]), pa.array(distinct, pa.string())).dictionary_decode()
            total = np.diff(offsets).astype(np.int64)
            yield pa.record_batch({"id": part.column("id"), "n_words": total, "n_removed": total - np.diff(ends),
                                   "text": pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20,
                    slice_bytes: int = 4_000_000) -> DataFrame:
    """(id, n_words, n_removed, text) for every row of ``docs``, without the passages that repeat.

    A word goes if a window of ``size`` words that covers it also starts earlier: in a
    document with a smaller id, or further up in the same one. Windows are judged on the
    texts as they come. Words are what ASCII white space separates, compared letter by
    letter; the kept ones are joined by single spaces. ``slice_bytes`` of text are compared
    at once; the result is the same for any number.

    Null, empty and blank texts have no words, and texts shorter than a window keep all of
    theirs. A row with a null id keeps all its words, and takes none from others. Rows that
    repeat an id don't take words from each other where equal windows start at the same
    word. Extra columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    known = texts.filter("id IS NOT NULL").select("id", "version", F.lit(0).cast("bigint").alias("start"), "text")
    spans = repeated_spans(known, size, slice_bytes).groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    kind = dict(texts.dtypes)["id"]
    kept = texts.join(spans, ["id", "version"], "left").select("id", "text", "spans").mapInArrow(
        _keep, f"id {kind}, n_words bigint, n_removed bigint, text string")
    return kept.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))
