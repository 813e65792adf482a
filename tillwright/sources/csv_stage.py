"""Headerless CSV staging and bulk load by column position.

Text is quoted whenever it needs to be, so commas, quotes and newlines
survive, as do outer spaces.  NULL is an empty field, empty text a quoted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"',
            "quoteAll": "false", "dateFormat": "yyyy-MM-dd", "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# What the reader takes an empty field for before it becomes NULL; it has to differ from every text.
_ABSENT = "\x00absent\x00"


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a folder of CSV parts, columns in order, no header."""
    df.write.mode("overwrite").options(**_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def bulk_load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV folder by position into `schema`; a bad field fails the load."""
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("nullValue", _ABSENT).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
