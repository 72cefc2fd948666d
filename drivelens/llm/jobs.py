"""The corpus operators as jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.llm import graph_search, hard_negatives, licenses, mixing, near_dedup, packing, quality, repeats, secrets, slots, tier_packing, vector_dedup, whitening
from drivelens.sources.tables import read_table

#: Span kinds of :data:`secrets.KINDS` that every scan reports.
BASE_KINDS = ("assign", "access", "hex")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest doc_id."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids, with segment boundaries and positions."""
    return packing.packed_matrices(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's candidate secrets as counts, a digest and a list of spans, and how many look live.

    A source is an owner, and its documents in one language are a repository.
    """
    found = secrets.secret_spans(read_table(spark, tables_dir, "documents"), owner=F.col("source"),
                                 repository=F.concat_ws("/", "source", "lang"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.live)).cast("bigint").alias("n_live"),
                        F.array_max(F.col("spans.owners")).alias("most_owners"),
                        F.array_max(F.col("spans.repositories")).alias("most_repositories"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth one."""
    return graph_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links to others of its label and its component."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is, and the licences that its lines name."""
    return licenses.license_matches(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes; ``slot`` is a document's place in its shard."""
    placed = slots.shard_by_slots(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes to bring every source near its target."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = tier_packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score by a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    fitted = quality.fit_quality_model(quality.learnable(docs, read_table(spark, tables_dir, "labels")))
    scored = quality.quality_scores(docs, fitted)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as passages of 20 words or more that stand earlier, and a digest of the rest."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's 32 leading coordinates, uncorrelated and of unit variance, one row per coordinate."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return (found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"),
                    "identity_error"))


def hard_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one counts as of the next label, so that labels cut through groups."""
    table = read_table(spark, tables_dir, "embeddings")
    moved = table.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(moved, F.col("vec_id") % 100 == 0)
