"""Replace partitions of a Parquet table, and clear those left without rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, part_col: str,
                     values: list) -> None:
    """Overwrite the given partitions of the table at `path` with no rows."""
    if not values:
        return
    name = f"tw_clear_{uuid.uuid4().hex[:10]}"
    data = T.StructType([f for f in schema.fields if f.name != part_col])
    part = next(f for f in schema.fields if f.name == part_col)
    spark.sql(f"CREATE TABLE {name} ({_ddl(data)}, `{part_col}` {part.dataType.simpleString()}) "
              f"USING parquet PARTITIONED BY (`{part_col}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                          for f in data.fields)
        for v in values:
            spec = "NULL" if v is None else repr(v)
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{part_col}` = {spec}) "
                      f"SELECT * FROM (SELECT {empty}) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(rows: DataFrame, path: str, part_col: str, emptied: list) -> None:
    """Overwrite the partitions that `rows` has, and those in `emptied` with nothing. Running it again changes nothing."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
    clear_partitions(rows.sparkSession, path, rows.schema, part_col, emptied)
