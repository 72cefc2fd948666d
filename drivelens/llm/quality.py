"""Text quality scored by a factorisation machine over hashed words, structure and metadata.

The machine weighs every feature and, through a short vector per feature, every pair of
features. The sum over all pairs equals half the difference between the square of the sum
and the sum of the squares of the weighted vectors, so a score takes time linear in the
number of features that a text has.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.llm.near_dedup import counted
from drivelens.llm.words import mix, slices, word_hashes

#: Buckets for hashed words; the length of each feature's vector.
BUCKETS, RANK = 1 << 14, 8
#: Structure and metadata features, each between 0 and about 1.
STRUCTURE = ["words", "characters", "lines", "distinct_words", "repeats_in_a_row", "most_frequent_word", "distinct_lines",
             "word_length", "letters", "digits", "punctuation", "capitals", "distinct_pairs", "empty"]
#: Bytes of text whose features are computed at once.
SLICE_BYTES = 2_000_000


def structure(texts: pa.Array, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features named in STRUCTURE, one row per text."""
    n, text = np.diff(offsets), np.repeat(np.arange(len(texts)), np.diff(offsets))

    def count(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(float)

    size, some = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(float), np.maximum(n, 1)
    _, times, of = counted(words, text)
    most = np.zeros(len(texts))
    np.maximum.at(most, of, times)
    follows = np.zeros(len(words), bool)
    follows[1:] = text[1:] == text[:-1]
    again = follows.copy()
    again[1:] &= words[1:] == words[:-1]
    pairs = counted(mix(words[1:]) ^ words[:-1], text[1:])[2] if len(words) > 1 else np.zeros(0, int)
    lines = pc.split_pattern(texts, "\n")
    line_of = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    distinct_lines = counted(lines.values.dictionary_encode().indices.to_numpy(zero_copy_only=False), line_of)[2]
    n_lines = np.bincount(line_of, minlength=len(texts))
    chars = np.maximum(size, 1)
    return np.stack([
        np.log1p(n) / 10, np.log1p(size) / 12, np.log1p(n_lines) / 6, np.bincount(of, minlength=len(texts)) / some,
        np.bincount(text[again], minlength=len(texts)) / some, most / some, np.bincount(distinct_lines, minlength=len(texts)) / np.maximum(n_lines, 1),
        np.minimum(size / some / 20, 2), count(r"\pL") / chars, count("[0-9]") / chars, count(r"[!-/:-@\[-`{-~]") / chars,
        count(r"\p{Lu}") / chars, np.minimum(np.bincount(pairs, minlength=len(texts)) / some, 1), n == 0], axis=1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, value, text number), ordered by text, of a batch without nulls."""
    words, offsets = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    bucket, times, of = counted((words % np.uint64(BUCKETS)).astype(np.int64), text)
    share = np.sqrt(times / np.maximum(np.diff(offsets), 1)[of])  # the squares of a text's word values sum to 1
    shape = structure(texts, words, offsets)
    feature = np.concatenate([bucket, np.tile(np.arange(BUCKETS, BUCKETS + len(STRUCTURE)), len(texts))])
    at = np.concatenate([of, np.repeat(np.arange(len(texts)), len(STRUCTURE))])
    order = np.argsort(at, kind="stable")
    return feature[order], np.concatenate([share, shape.ravel()])[order], at[order]


class FactorisationMachine:
    """Weights of features and of their pairs, fitted to 0/1 labels by stochastic gradient steps (Adam)."""

    def __init__(self, seed: int = 11):
        size = BUCKETS + len(STRUCTURE)
        start = np.random.default_rng(seed).normal(0, 0.05, (size, RANK))
        self.bias, self.weights = 0.0, np.concatenate([np.zeros((size, 1)), start], axis=1)

    def _sums(self, feature: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        scaled = self.weights[feature] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled[:, 1:] ** 2).sum(axis=1), starts)
        return scaled, sums, self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def score(self, feature: np.ndarray, value: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text; every text has its structure features."""
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        return 1 / (1 + np.exp(-np.clip(self._sums(feature, value, starts)[2], -30, 30)))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 12) -> FactorisationMachine:
        """Fit to texts given as (feature, value); an epoch visits them in a new random order."""
        random, step = np.random.default_rng(seed), 0
        mean, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for low in range(0, len(texts), batch):
                rows = order[low:low + batch]
                feature, value = (np.concatenate(c) for c in zip(*(texts[i] for i in rows)))
                sizes = np.array([len(texts[i][0]) for i in rows])
                scaled, sums, raw = self._sums(feature, value, np.cumsum(sizes) - sizes)
                wrong = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
                pull = np.repeat(sums, sizes, axis=0) - scaled
                pull[:, 0] = 1
                pull *= (np.repeat(wrong, sizes) * value)[:, None]
                used, place = np.unique(feature, return_inverse=True)
                slope = np.stack([np.bincount(place, p, len(used)) for p in pull.T], axis=1) + decay * self.weights[used]
                step += 1
                mean[used] = 0.9 * mean[used] + 0.1 * slope
                spread[used] = 0.99 * spread[used] + 0.01 * slope ** 2
                self.weights[used] -= rate * mean[used] / (1 - 0.9 ** step) / (np.sqrt(spread[used] / (1 - 0.99 ** step)) + 1e-8)
                self.bias -= rate * wrong.sum()
        return self


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        for part in slices(batch.column(0), SLICE_BYTES):
            feature, value, text = features(part)
            cuts = np.flatnonzero(np.diff(text)) + 1
            texts += zip(np.split(feature, cuts), np.split(value, cuts))
        labels += batch.column(1).to_pylist()
    if texts:
        model = FactorisationMachine().fit(texts, np.array(labels, float))
        yield pa.record_batch({"model": pa.array([pickle.dumps((model.bias, model.weights.astype(np.float32)))], pa.binary())})


def fit_quality_model(labelled: DataFrame, sample_rows: int = 10_000) -> bytes | None:
    """Fit on a sample of ``labelled`` (text, label 0 or 1); None if there are no labels.

    The sample holds ``sample_rows`` rows at most, those with the smallest hashes, so the
    same rows give the same model. It is fitted in one task; the model has a fixed size.
    Null labels are left out, null texts count as empty.
    """
    rows = (labelled.filter(F.col("label").isin(0, 1))
            .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label")))
    sample = rows.orderBy(F.xxhash64("text", "label"), "text", "label").limit(sample_rows).coalesce(1)
    fitted = sample.mapInArrow(_fit, "model binary").first()
    return bytes(fitted.model) if fitted else None


def _score(fitted: bytes | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorisationMachine()
        if fitted is not None:
            model.bias, model.weights = pickle.loads(fitted)
        for batch in batches:
            scores = [model.score(*features(part)) if fitted is not None else np.full(len(part), 0.5)
                      for part in slices(batch.column(batch.num_columns - 1), SLICE_BYTES)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                  names=[*batch.schema.names[:-1], "score"])

    return run


def quality_scores(docs: DataFrame, fitted: bytes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the probability that its text is labelled 1.

    Scores depend on the text alone; a null text scores like an empty one. Without a fitted
    model every score is 0.5. Null ids and repeated rows are scored like others. Extra
    columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_score(fitted), f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learnable(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """(text, label) of up to ``sample_rows`` labelled documents that aren't held out; null ids match nothing.

    The sample is drawn from the labels alone, by the ids' hashes, and is small enough to be
    sent to every executor, so that no text is moved but those in the sample.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")


def keep_good(docs: DataFrame, fitted: bytes | None, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, all columns kept; see :func:`quality_scores`."""
    scored = _score(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.string()).fill_null("")
            scores = next(scored(iter([pa.record_batch({"text": texts})]))).column("score")
            yield batch.filter(pc.greater_equal(scores, least))

    return docs.mapInArrow(run, docs.schema)
