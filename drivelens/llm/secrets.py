"""Credentials in texts, told apart from copied examples by how many owners hold them.

A key that one owner's files hold looks live. The same key in the repositories of many
owners is an example from some manual. The scan keeps digests of the candidates, never
their values, and counts the distinct owners and repositories of each over the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.session import ensure_checkpoint_dir

#: Kind, pattern, the group that holds the secret, its least length. Order breaks ties between spans.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    ("pem", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 0),
]
SPAN = "struct<kind:string,start:bigint,end:bigint,digest:binary>"


def find_spans(text: str, kinds: list[tuple]) -> list[dict]:
    """Candidates of the given kinds in one text, by start, then kind; offsets count code points."""
    spans = [(m.start(), at, m.end(), m.group(group)) for at, (_, pattern, group, least) in kinds
             for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least]
    return [{"kind": KINDS[at][0], "start": start, "end": end, "digest": xxhash.xxh3_128_digest(value)}
            for start, at, end, value in sorted(spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with their last column, the text, replaced by its spans."""
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.binary())]))
    for batch in batches:
        texts = batch.column("text")
        hits: dict[int, list] = {}
        for at, kind in enumerate(KINDS):  # a fast search picks the texts in which to look for spans
            for row in pc.indices_nonzero(pc.match_substring_regex(texts, kind[1]).fill_null(False)).to_pylist():
                hits.setdefault(row, []).append((at, kind))
        found = [find_spans(texts[i].as_py(), hits[i]) if i in hits else [] for i in range(len(texts))]
        yield pa.record_batch([*batch.columns[:-1], pa.array(found, spans_type)], names=[*batch.schema.names[:-1], "spans"])


def content_key(text: Column) -> Column:
    """What identifies a text; null counts as empty."""
    return F.md5(F.coalesce(text.cast("string"), F.lit("")))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: Column | None = None,
                 repository: Column | None = None, copied_from: int = 5) -> DataFrame:
    """(id, content, spans) for every row of ``docs``; content is :func:`content_key` of its text.

    Each span has kind, start, end (code points, end exclusive), the digest of the secret,
    the number of distinct owners and repositories in which it occurs, and whether it looks
    live: it does unless ``copied_from`` owners or more hold it. Repositories don't decide, as
    an owner may use one live key in many of them. Owner and repository default to the
    column ``source``.

    Null and empty texts have no spans. Unknown (null) owners do not count; a secret that
    only they hold looks live. Repeated rows give repeated results and do not raise the
    counts. Extra columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    owner = F.col("source") if owner is None else owner
    rows = docs.select(F.col(id_col).alias("id"), content_key(F.col(text_col)).alias("content"), owner.cast("string").alias("owner"),
                       (owner if repository is None else repository).cast("string").alias("repository"),
                       F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    scanned = rows.mapInArrow(_scan, f"id {kind}, content string, owner string, repository string, spans array<{SPAN}>").checkpoint()
    holding = scanned.filter(F.size("spans") > 0)
    spread = (holding.select("owner", "repository", F.explode("spans.digest").alias("digest"))
              .groupBy("digest").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))
    judged = (holding.dropDuplicates(["content"]).select("content", F.posexplode("spans").alias("at", "span"))
              .select("content", "at", "span.*").join(spread, "digest")
              .groupBy("content").agg(F.sort_array(F.collect_list(F.struct(
                  "at", "kind", "start", "end", "digest", "owners", "repositories",
                  (F.col("owners") < copied_from).alias("live")))).alias("spans")))
    return (scanned.select("id", "content").join(judged, "content", "left")
            .select(F.col("id").alias(id_col), "content", F.coalesce("spans", F.array()).alias("spans")))


def redact_live_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every live-looking secret's span replaced by ``mark``; copied examples stay.

    Overlapping spans are replaced together. All rows and columns are kept; see
    :func:`secret_spans` for ``options`` and for how odd rows are treated.
    """
    found = secret_spans(docs, text_col=text_col, **options)
    live = (found.select("content", F.filter("spans", lambda s: s.live).alias("_live")).filter(F.size("_live") > 0)
            .dropDuplicates(["content"]).withColumnRenamed("content", "_content"))
    text = F.col(text_col)
    # State: the text so far and the end of the last span in the original text.
    pieces = F.aggregate(
        "_live", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("end")),
        lambda done, s: F.struct(
            F.when(s.start < done.end, done.out).otherwise(F.concat(
                done.out, F.substring(text, (done.end + 1).cast("int"), (s.start - done.end).cast("int")), F.lit(mark))).alias("out"),
            F.greatest(s.end, done.end).alias("end")),
        lambda done: F.concat(done.out, F.substring(text, (done.end + 1).cast("int"), F.length(text))))
    return (docs.join(live, content_key(text) == F.col("_content"), "left")
            .withColumn(text_col, F.when(F.col("_live").isNull(), text).otherwise(pieces)).drop("_content", "_live"))
