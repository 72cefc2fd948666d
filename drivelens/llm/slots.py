"""Sharding through a fixed number of virtual slots.

A record belongs to one of some thousands of slots for good, by its hash. A small map says
in which shard each slot lies. Shards are balanced by editing the map, so that a later
change moves whole slots and never deals the records anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.session import ensure_checkpoint_dir
from drivelens.streaming.incremental import stored

MAP_SCHEMA = "version int, slot int, shard int"


def virtual_slot(slots: int, *columns: Column) -> Column:
    """The slot of a record, from 0; it depends on the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(slot, bytes, rows) of the slots that hold ``records`` (slot, size)."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def _deal(loose: Column, loads: Column) -> Column:
    """Place slots (bytes, slot), largest first, each into the shard that holds the fewest bytes."""
    def place(state, item):
        shard = F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1
        return F.struct(
            F.transform(state.loads, lambda load, i: load + F.when(i == shard, item.bytes).otherwise(F.lit(0))).alias("loads"),
            F.array_append(state.placed, F.struct(item.slot.alias("slot"), shard.alias("shard"))).alias("placed"))

    nothing = F.array().cast("array<struct<slot:int,shard:int>>")
    return F.aggregate(loose, F.struct(loads.alias("loads"), nothing.alias("placed")), place, lambda state: state.placed)


def new_slot_map(sizes: DataFrame, shards: int, slots: int) -> DataFrame:
    """Version 1 of the map (version, slot, shard): every slot, with near equal bytes per shard."""
    known = sizes.groupBy().agg(F.collect_list(F.struct("slot", "bytes")).alias("known"))
    all_slots = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda s: F.struct(F.lit(0).cast("bigint").alias("bytes"), s.alias("slot")))
    filled = F.transform("known", lambda k: F.struct(k.bytes.alias("bytes"), k.slot.alias("slot")))
    empty = F.filter(all_slots, lambda s: ~F.array_contains(F.col("known.slot"), s.slot))
    order = F.reverse(F.array_sort(F.concat(filled, empty)))
    dealt = _deal(order, F.array_repeat(F.lit(0).cast("bigint"), shards))
    return known.select(F.lit(1).alias("version"), F.inline(dealt))


def rebalanced_slot_map(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` for the slots' present sizes and number of shards.

    A shard keeps its largest slots up to an equal share of all bytes; what lies beyond the
    share, or in a shard that is no more, is dealt to the shards with the fewest bytes.
    """
    now = slot_map.join(sizes.select("slot", "bytes"), "slot", "left").fillna(0, ["bytes"])
    held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    share = F.sum("bytes").over(Window.partitionBy("version")) / shards
    now = now.withColumn("share", share).withColumn(
        "stays", (F.col("shard") < shards) & (F.sum("bytes").over(held.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("share")))
    whole = now.groupBy("version").agg(
        F.collect_list(F.when(F.col("stays"), F.struct("slot", "shard"))).alias("kept"),
        F.reverse(F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "slot"))))).alias("loose"),
        *[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0)).alias(f"load_{i}") for i in range(shards)])
    dealt = _deal(F.col("loose"), F.array(*[f"load_{i}" for i in range(shards)]))
    return whole.select((F.col("version") + 1).alias("version"), F.inline(F.concat("kept", dealt)))


def stored_slot_map(sizes: DataFrame, shards: int, slots: int, store: str) -> DataFrame:
    """The next version of the map kept under the path ``store``, which is added to the earlier ones.

    The latest version is edited for the slots' present sizes; the first is dealt anew. A
    version is one file, so a stopped run leaves all of it or nothing. One run at a time may
    add to a store.
    """
    spark = sizes.sparkSession
    versions = stored(spark, store, MAP_SCHEMA)
    latest = versions.agg(F.max("version")).first()[0]
    if latest:
        known = versions.filter(F.col("version") == latest)
        if known.count() != slots:
            raise ValueError(f"the slot map in {store} does not have {slots} slots")
        edited = rebalanced_slot_map(known, sizes, shards)
    else:
        edited = new_slot_map(sizes, shards, slots)
    edited.coalesce(1).write.mode("append").parquet(store)
    return stored(spark, store, MAP_SCHEMA).filter(F.col("version") == (latest or 0) + 1)


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (slot, ...) with their shard and position, gapless from 0 within the shard.

    Records are numbered slot by slot, and within a slot by ``order``. So no task sorts more
    than one slot, and a slot's first position comes from the slots' row counts.
    """
    counts = slot_map.join(records.groupBy("slot").agg(F.count(F.lit(1)).alias("rows")), "slot", "left").fillna(0, ["rows"])
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("slot", "shard", F.coalesce(before, F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
    # One row per slot, and the number of slots is fixed: small enough for every executor.
    return (records.withColumn("at", at).join(F.broadcast(starts), "slot")
            .withColumn("position", F.col("start") + F.col("at") - 1).drop("start", "at"))


def shard_by_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8, slots: int = 4096,
                   store: str | None = None) -> DataFrame:
    """(id, size, text_crc32, slot, shard, position) of every row of ``docs``.

    Size is the text's UTF-8 bytes plus 1. The slot comes from the id and the text; the
    shards' bytes are near equal, as far as the largest slot allows. With a path ``store``
    the map of slots to shards is kept there, and a later call for a grown corpus or another
    number of shards moves only the slots that it must; without one, slots are dealt anew.

    A null text has no bytes, and its checksum is that of an empty one. Null ids and
    repeated rows are placed like others, copies of a row in one slot. Extra columns are
    ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"))
    records = records.withColumn("slot", virtual_slot(slots, F.col("id"), F.col("text_crc32"))).checkpoint()
    sizes = slot_sizes(records)
    slot_map = stored_slot_map(sizes, shards, slots, store) if store else new_slot_map(sizes, shards, slots)
    return place_records(records, slot_map, ["id", "text_crc32", "size"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "slot", "shard", "position")
