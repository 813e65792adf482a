"""Deal records to shards through a fixed number of slots.

A record's slot depends on the record alone and never changes. A small table maps slots to shards; it is stored in
versions, and only edited when shards are added, removed or out of balance, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.operators.keys import dense_ids
from tillwright.session import checkpoint_root, new_run_folder, path_exists

#: Enough for a slot to be a small part of a shard, few enough for the map to stay a small table.
SLOTS = 8192


def slot_of(*key: Column | str, slots: int = SLOTS) -> Column:
    """Slot of a record by its key; records with equal keys share a slot."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def even_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """A first map (slot, shard) that deals the slots in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """slot_map (slot, shard), edited so that shards 0 to `shards` - 1 hold nearly equal sums of sizes (slot, bytes).

    Each shard keeps its largest slots up to an equal part of all bytes. The others are dealt anew, the largest first,
    each to the shard with the fewest bytes by then. Slots without records stay, unless their shard is gone. Both inputs
    have a row for each slot at most, so their size does not depend on the number of records.
    """
    weighed = slot_map.join(sizes, "slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("long"))
    total = F.sum("bytes").over(Window.partitionBy())
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    loose = (F.col("shard") >= shards) | ((F.col("bytes") > 0) & (running * shards > total))
    weighed = weighed.withColumn("loose", loose)
    kept = slot_map.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        weighed.where("not loose").groupBy("shard").agg(F.sum("bytes").alias("load")), "shard", "left")
    loads = kept.agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", F.coalesce("load", F.lit(0)).cast("long").alias("load")))),
                                 lambda s: s["load"]).alias("loads"))
    moving = weighed.where("loose").agg(F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False).alias("moving"))

    def deal(done: Column, slot: Column) -> Column:
        to = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int") - 1
        return F.struct(F.transform(done["loads"], lambda load, i: load + F.when(i == to, slot["bytes"]).otherwise(0)).alias("loads"),
                        F.concat(done["moves"], F.array(F.struct(slot["slot"].alias("slot"), to.alias("to")))).alias("moves"))

    nothing = F.array().cast("array<struct<slot:int,to:int>>")
    moves = loads.crossJoin(moving).select(F.explode(F.aggregate(
        "moving", F.struct("loads", nothing.alias("moves")), deal, lambda done: done["moves"])).alias("move")).select("move.*")
    return slot_map.join(moves, "slot", "left").select("slot", F.coalesce("to", "shard").alias("shard"))


def store_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Add a version to the maps under `path`. Only one left unfinished by a stopped run is written again."""
    slot_map.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")


def stored_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version under `path`, 0 if there is none."""
    version = 0
    while path_exists(spark, f"{path}/version={version + 1}/_SUCCESS"):
        version += 1
    return version


def shard_documents(docs: DataFrame, shards: int = 40, path: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, map_version, shard, slot) for docs (doc_id, text, ...).

    `size` is the text's UTF-8 bytes plus 16; a null text counts as empty. The newest map under `path` is edited to fit
    the sizes and stored as the next version; without one, or without `path`, an even map is version 1. `slot` counts
    the documents of each shard from 0 by doc_id, null first. Copies of a row share a virtual slot, and so a shard.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = path or new_run_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).withColumn(
        "virtual_slot", slot_of("doc_id", "text_crc32")).checkpoint()
    version = latest_version(spark, path)
    if not version:
        version = 1
        store_map(even_map(spark, shards), path, version)
    sizes = records.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    store_map(rebalanced(stored_map(spark, path, version), sizes, shards), path, version + 1)
    current = stored_map(spark, path, version + 1).withColumnRenamed("slot", "virtual_slot")
    placed = dense_ids(records.join(F.broadcast(current), "virtual_slot"), ["shard", "doc_id", "text_crc32"], "rank")
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "virtual_slot", F.lit(version + 1).alias("map_version"), "shard",
        (F.col("rank") - F.col("first")).alias("slot"))
