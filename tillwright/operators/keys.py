"""Dense surrogate keys numbered in natural-key order, without a single-task window.

Rows are range-partitioned by the ordering columns (adaptive execution may
merge neighbouring ranges, which keeps them ordered) and sorted within each
partition; `monotonically_increasing_id` then carries the row's index inside
its partition.  A checkpoint pins that layout, the per-partition row counts
(one row per partition) give each partition its offset, and key = start +
offset + index + 1.  The result is the row's rank in the global order, so it
does not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import checkpoint_root


def dense_ids(df: DataFrame, order_cols: list[str], name: str, start: Column | int = 0,
              partitions: int | None = None) -> DataFrame:
    """Add `name` = start + rank of the row in `order_cols` order (1-based).

    `order_cols` must identify rows uniquely for the numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    ranged = (ranged
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.col("_off") + index + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate row)."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
