"""Relational databases over JDBC.

The caller passes the connection URL and properties (user, password, driver);
none are stored here.  Reads split on a numeric column so every executor pulls
its own key range; writes append in parallel batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, computed by the database as one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    lo, hi = row[0], row[1]
    return int(lo or 0), int(hi or 0)


def read_table(spark: SparkSession, url: str, table: str, column: str, partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Whole table, split into `partitions` key ranges between its smallest and largest key."""
    lo, hi = key_bounds(spark, url, table, column, properties)
    return read_partitioned(spark, url, table, column, lo, hi + 1, partitions, properties)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           batch_size: int = 10000) -> None:
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
