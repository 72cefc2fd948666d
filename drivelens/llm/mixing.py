"""Mixing sources to target weights, with whole copies and a Pareto sample of further ones.

A source's target says how often its words are wanted on average. Each document gets its
own expected number of copies around that average. The whole part is certain; one more
copy is drawn with the remaining fraction as its inclusion probability, by ranking the
documents on random odds divided by inclusion odds and taking the first ones until the
source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.session import ensure_checkpoint_dir


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    Sources weigh ``cycle`` in turn, in code point order with null last. They share the sum
    of all sizes by weight; none gets more than ``most`` times its size, and the excess goes
    to the others by weight. The common share per weight is where the sources below their
    limit take exactly what the limited ones leave, so it is found from running sums over
    the sources, ordered by limit per weight.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle))).cast("int") + 1))
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * most
    ranked = everything.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(ranked), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ranked), F.lit(0))))
    # A source is limited if the share left to it and all later ones exceeds its limit.
    weighed = weighed.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    share = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return weighed.select("source", "source_size", F.when(F.col("open"), share * F.col("weight")).otherwise(limit).cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most: int = 3, tilt: float = 0.5, seed: int = 17, bins: int = 1024) -> DataFrame:
    """(id, content, source, size, source_size, target, copies) for every row of ``docs``.

    Documents with a larger share of distinct words than their source's average are
    expected more often, by ``tilt`` of what the limits of 0 and ``most`` copies allow. A
    source's taken words miss its target by at most half of one document. The same rows
    give the same mix; order and partitions don't matter.

    Each source is ranked in ``bins`` ranges of its random order, so that no task sorts a
    whole source. A null text has no words and is never copied. Null sources are one
    source. Rows that repeat an id are ranked by their text, identical rows next to each
    other. Extra columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    rows = docs.select(F.col(id_col).alias("id"), F.md5(text).alias("content"), F.col(source_col).cast("string").alias("source"),
                       F.size(words).cast("bigint").alias("size"), F.size(F.array_distinct(words)).alias("distinct"))
    rows = rows.checkpoint().withColumn("variety", F.when(F.col("size") > 0, F.col("distinct") / F.col("size")).otherwise(F.lit(0.0)))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("distinct").alias("distinct"))
    targets = source_targets(totals.select("source", "source_size"), most=most)
    per_source = (totals.select(F.col("source").alias("s"), (F.col("distinct") / F.greatest("source_size", F.lit(1))).alias("average"))
                  .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    expected = rate + tilt * F.least(rate, most - rate) * (F.col("variety") - F.col("average"))
    # Uniform in (0, 1), fixed by the row's content.
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id", "content"), F.lit(2 ** 40)) + 0.5) / 2.0 ** 40
    planned = (rows.join(per_source, F.col("source").eqNullSafe(F.col("s"))).drop("s")
               .withColumn("certain", F.floor(F.least(F.greatest(expected, F.lit(0.0)), F.lit(float(most)))))
               .withColumn("chance", F.greatest(expected - F.col("certain"), F.lit(0.0)))
               .withColumn("rank", F.when(F.col("chance") <= 0, F.lit(float("inf"))).otherwise(
                   uniform / (1 - uniform) * (1 - F.col("chance")) / F.col("chance")))
               .withColumn("bin", F.when(F.col("chance") <= 0, bins).otherwise(F.floor(F.col("rank") / (1 + F.col("rank")) * bins)).cast("int")))
    wanting = F.when(F.col("chance") > 0, F.col("size")).otherwise(F.lit(0))
    sums = planned.groupBy("source", "bin").agg(F.sum(wanting).alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("bin").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
                         F.sum("sure").over(Window.partitionBy("source")).alias("sure"))
    before = Window.partitionBy("source", "bin").orderBy("rank", "id", "content").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("start") + F.coalesce(F.sum(wanting).over(before), F.lit(0))
    return (planned.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
            .withColumn("reached", reached)
            .withColumn("extra", (F.col("chance") > 0) & (F.col("reached") + F.col("size") / 2 <= F.col("target") - F.col("sure")))
            .select(F.col("id").alias(id_col), "content", "source", "size", "source_size", "target",
                    (F.col("certain") + F.col("extra").cast("bigint")).alias("copies")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` takes it, all columns kept.

    Rows that repeat both id and text are taken alike.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col, **options).filter("copies > 0")
    copies = mixed.groupBy(F.col(id_col).alias("_id"), F.col("content").alias("_content")).agg(F.max("copies").cast("int").alias("_copies"))
    same = (F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))) == F.col("_content")) & F.col(id_col).eqNullSafe(F.col("_id"))
    return docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
