"""A folder of exported tables, one Parquet dataset per table: `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright import schemas

# Declared schemas of the exported tables; reads use them instead of inference
# so a missing column fails loudly and types never drift.
EXPORTED = {
    "branches": schemas.BRANCH,
    "product_lines": schemas.PRODUCT_LINE,
    "products": schemas.PRODUCT,
    "shoppers": schemas.CUSTOMER,
    "invoices": schemas.INVOICE,
    "invoice_feed": schemas.RAW_FEED,
    "shopper_changes": schemas.CUSTOMER_CHANGE,
    "load_log": schemas.LOAD_AUDIT,
    "holiday_dates": schemas.HOLIDAY,
}


class TableFolder:
    """Lazy access to the tables of one folder; each read is a pruned Parquet scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in EXPORTED:
            reader = reader.schema(EXPORTED[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
