"""Raw invoice feed readers with a fixed all-text schema (no type inference)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import FEED_COLUMNS, FEED_TEXT_COLUMNS, RAW_FEED


def normalize_header(name: str) -> str:
    """'Invoice ID ' -> 'invoice_id': trimmed, lower-cased, spaces to underscores."""
    return re.sub(r"\s+", "_", name.strip().lower())


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_FEED).parquet(path).select(*FEED_COLUMNS)


def read_feed_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delivered CSV files with a header; every field stays text (no type inference).

    Columns are addressed by normalised header, so case and spacing of the
    delivered header do not matter; columns outside the feed are ignored and
    missing ones read as empty.  Files read together must have the same columns
    in the same order; others are refused with an error.  Ingestion metadata comes from each file's
    name and modification time.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("sep", sep)
           .option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
           .option("enforceSchema", False).csv(path))
    named = raw.toDF(*[normalize_header(h) for h in raw.columns])
    cols = [F.col(c) if c in named.columns else F.lit("").alias(c) for c in FEED_TEXT_COLUMNS]
    return named.select(*cols,
                        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("received_at"))
