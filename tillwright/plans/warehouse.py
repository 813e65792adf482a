"""Physical layout of the warehouse and its table operations.

Layers are folders under one root: `nds` (normalised entities and invoices),
`dds_dim` and `dds_fact` (star schema), `data_mart` (wide sales rows) and
`meta` (load audit, error log, quarantined rows).  Dated tables -- invoices,
fact and mart -- are partitioned by the invoice date's month (`month_key`,
yyyyMM, the default) or day (`day_key`, yyyyMMdd) so windowed loads read and
rewrite only the partitions they touch.  Day partitions suit daily incremental
loads on very large tables: a load rewrites one day instead of its month.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright import schemas
from tillwright.functions.calendar import date_key
from tillwright.plans.publication import Publication
from tillwright.session import folders_in, new_run_folder, path_exists
from tillwright.settings import ERROR_PREFIX
from tillwright.sources.tables import TableFolder


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    key: str | None = None
    date_col: str | None = None  # partitioned by month of this column when set


QUARANTINE = T.StructType(list(schemas.TYPED_FEED.fields) + [
    T.StructField("reason", T.StringType(), True), T.StructField("rejected_on", T.DateType(), True)])
CHANGE_REJECTS = T.StructType(list(schemas.CUSTOMER_CHANGE.fields) + [
    T.StructField("problem", T.StringType(), True)])

TABLES: dict[str, TableSpec] = {
    "nds.branch": TableSpec(schemas.BRANCH, "branch_id"),
    "nds.customer": TableSpec(schemas.CUSTOMER, "customer_id"),
    "nds.customer_slot": TableSpec(schemas.CUSTOMER_SLOT, "customer_id"),
    "nds.customer_quantity": TableSpec(schemas.CUSTOMER_QUANTITY, "customer_id"),
    "nds.product_line": TableSpec(schemas.PRODUCT_LINE, "product_line_id"),
    "nds.product": TableSpec(schemas.PRODUCT, "product_id"),
    "nds.invoice": TableSpec(schemas.INVOICE, "invoice_id", "date"),
    "nds.invoice_arrival": TableSpec(schemas.INVOICE_ARRIVAL, "invoice_id", "received_at"),
    "nds.customer_history": TableSpec(schemas.CUSTOMER_HISTORY, "version_id"),
    "nds.holiday": TableSpec(schemas.HOLIDAY, "holiday_date"),
    "stage.invoice_lines": TableSpec(schemas.TYPED_FEED, None, "date"),
    "dds_dim.customer": TableSpec(schemas.DIM_CUSTOMER, "customer_id"),
    "dds_dim.branch": TableSpec(schemas.DIM_BRANCH, "branch_id"),
    "dds_dim.product": TableSpec(schemas.DIM_PRODUCT, "product_id"),
    "dds_dim.date": TableSpec(schemas.DIM_DATE, "id"),
    "dds_fact.invoice": TableSpec(schemas.FACT_INVOICE, "invoice_id", "date_id"),
    "data_mart.sales": TableSpec(schemas.MART_SALES, "invoice_id", "date"),
    "meta.meta_dds_loads": TableSpec(schemas.LOAD_AUDIT),
    "meta.load_errors": TableSpec(schemas.LOAD_ERRORS),
    "meta.feed_rejects": TableSpec(QUARANTINE),
    "meta.feed_files": TableSpec(schemas.FEED_FILE, "source_file"),
    "meta.file_rejects": TableSpec(QUARANTINE, "source_file", "received_at"),
    "meta.held_lines": TableSpec(schemas.HELD_LINE),
    "meta.change_rejects": TableSpec(CHANGE_REJECTS),
}

# Exported tables of an existing warehouse and where they land.
BOOTSTRAP = {
    "branches": "nds.branch",
    "shoppers": "nds.customer",
    "product_lines": "nds.product_line",
    "products": "nds.product",
    "invoices": "nds.invoice",
    "holiday_dates": "nds.holiday",
    "load_log": "meta.meta_dds_loads",
}


GRAINS = ("month", "day")


def _partition_of(spec: TableSpec, grain: str) -> Column:
    """Month or day key of a row's date; undated rows are kept under 0."""
    c = F.col(spec.date_col)
    day = c.cast("int") if spec.date_col == "date_id" else date_key(c)
    return F.coalesce(day if grain == "day" else (day / 100).cast("int"), F.lit(0))


def _key_of(d: dt.date, grain: str) -> int:
    return int(d.strftime("%Y%m%d")) if grain == "day" else d.year * 100 + d.month


class Warehouse:
    """Tables of one warehouse root; reads are lazy, writes are whole jobs.

    A warehouse may be attached to a folder of exported tables: until one of
    those tables is first written here, reads go straight to the export, and
    the first append or upsert copies it in.  A load that only reads the
    normalised layer never copies it.
    """

    def __init__(self, spark: SparkSession, root: str, export: TableFolder | None = None, grain: str = "month"):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.export = export
        self.grain = grain
        self.part = f"{grain}_key"
        self._attached = {v: k for k, v in BOOTSTRAP.items()} if export else {}
        self.publishing: set[str] = set()  # Staging folders of changes that this process is making now.
        self._log_lock = threading.Lock()  # Two appends to one folder at a time would remove each other's files.

    @classmethod
    def fresh(cls, spark: SparkSession, kind: str = "warehouse", grain: str = "month") -> "Warehouse":
        return cls(spark, new_run_folder(spark, kind), grain=grain)

    @classmethod
    def from_export(cls, spark: SparkSession, folder: str, kind: str = "warehouse",
                    grain: str = "month") -> "Warehouse":
        return cls(spark, new_run_folder(spark, kind), TableFolder(spark, folder), grain)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def _from_export(self, name: str) -> DataFrame | None:
        if name in self._attached and not self.exists(name):
            return schemas.conform(self.export.read(self._attached[name]), TABLES[name].schema)
        return None

    def own(self, name: str) -> None:
        """Copy an attached table in, so that it can change here."""
        exported = self._from_export(name)
        if exported is not None:
            self.overwrite(name, exported)
        self._attached.pop(name, None)

    def path(self, name: str) -> str:
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def schema(self, name: str) -> T.StructType:
        return TABLES[name].schema

    def stored_schema(self, name: str) -> T.StructType:
        """The table's columns and, for a dated table, its partition."""
        part = [T.StructField(self.part, T.IntegerType(), True)] if self.is_partitioned(name) else []
        return T.StructType(list(TABLES[name].schema.fields) + part)

    def key(self, name: str) -> str | None:
        return TABLES[name].key

    def is_partitioned(self, name: str) -> bool:
        return TABLES[name].date_col is not None

    def part_of(self, d: dt.date) -> int:
        """The partition that holds rows of date `d`."""
        return _key_of(d, self.grain)

    # -- layout -----------------------------------------------------------
    def init(self) -> None:
        """Create every missing table empty; existing and attached tables are left alone."""
        for name, spec in TABLES.items():
            if name not in self._attached and not path_exists(self.spark, self.path(name)):
                empty = self.spark.createDataFrame([], self.stored_schema(name))
                w = empty.write.mode("overwrite")
                if spec.date_col:
                    w = w.partitionBy(self.part)
                w.parquet(self.path(name))

    def import_tables(self, folder: TableFolder) -> None:
        """Copy exported tables of an existing warehouse into their layers."""
        for export, name in BOOTSTRAP.items():
            self.overwrite(name, folder.read(export))
            self._attached.pop(name, None)

    # -- reads ------------------------------------------------------------
    def _scan(self, name: str) -> DataFrame | None:
        if not self.exists(name):
            return None
        return self.spark.read.schema(self.stored_schema(name)).parquet(self.path(name))

    def stored(self, name: str) -> DataFrame:
        """Stored rows with their partition; none if the table does not exist yet."""
        df = self._scan(name)
        return self.spark.createDataFrame([], self.stored_schema(name)) if df is None else df

    def stored_in(self, name: str, wanted: Callable[[int], bool]) -> DataFrame:
        """Stored rows of the partitions that are `wanted`; files of the others are not even listed."""
        folders = [f for f in folders_in(self.spark, self.path(name)) if f"/{self.part}=" in f and wanted(int(f.rsplit("=", 1)[1]))]
        reader = self.spark.read.schema(self.stored_schema(name)).option("basePath", self.path(name))
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.stored_schema(name))

    def read(self, name: str) -> DataFrame:
        spec = TABLES[name]
        exported = self._from_export(name)
        if exported is not None:
            return exported
        df = self._scan(name)
        if df is None:
            return self.spark.createDataFrame([], spec.schema)
        return df.select(*spec.schema.fieldNames())

    def read_window(self, name: str, lo: dt.date, hi: dt.date) -> DataFrame:
        """Rows whose date lies in [lo, hi]; month partitions outside are never listed."""
        spec = TABLES[name]
        if spec.date_col == "date_id":
            cond = F.col("date_id").between(int(lo.strftime("%Y%m%d")), int(hi.strftime("%Y%m%d")))
        else:
            cond = F.col(spec.date_col).between(F.lit(lo), F.lit(hi))
        if not self.exists(name):
            return self.read(name).where(cond)
        lo_k, hi_k = self.part_of(lo), self.part_of(hi)
        return self.stored_in(name, lambda k: lo_k <= k <= hi_k).where(cond).select(*spec.schema.fieldNames())

    # -- writes -----------------------------------------------------------
    def prepared(self, name: str, df: DataFrame) -> DataFrame:
        """`df` with the table's columns, types and partition."""
        spec = TABLES[name]
        df = schemas.conform(df, spec.schema)
        if spec.date_col:
            df = df.withColumn(self.part, _partition_of(spec, self.grain))
        return df

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table; `df` must not read the table it replaces."""
        spec = TABLES[name]
        df = self.prepared(name, df)
        if spec.date_col:
            order = [c for c in (self.part, spec.key) if c]
            (df.repartitionByRange(*order).write.mode("overwrite")
             .partitionBy(self.part).parquet(self.path(name)))
        else:
            df.write.mode("overwrite").parquet(self.path(name))
        self._attached.pop(name, None)

    def append(self, name: str, df: DataFrame, gather: bool = False) -> None:
        """Add rows to the table.

        `gather` brings the rows of a partition together first.  Otherwise each task sorts all that it has read by
        partition, which takes much memory for long rows, and writes a file for each partition.
        """
        self.own(name)
        spec = TABLES[name]
        df = self.prepared(name, df)
        if gather:
            df = df.hint("rebalance", F.col(self.part))  # Splits large partitions over several tasks.
        w = df.write.mode("append")
        if spec.date_col:
            w = w.partitionBy(self.part)
        w.parquet(self.path(name))

    def upsert(self, name: str, df: DataFrame) -> None:
        """Replace stored rows with the same key in every column, add the rest."""
        change = Publication(self)
        change.upsert(name, df)
        change.publish()

    def log_error(self, job: str, message: str, today: dt.date | None = None) -> None:
        row = [(today or dt.date.today(), job, ERROR_PREFIX + message)]
        with self._log_lock:
            self.append("meta.load_errors", self.spark.createDataFrame(row, schemas.LOAD_ERRORS))

    def audit(self, start: dt.date | None, end: dt.date | None, status: str,
              today: dt.date | None = None) -> None:
        self.audit_many([(start, end, status)], today)

    def audit_many(self, runs: list[tuple], today: dt.date | None = None) -> None:
        rows = [(today or dt.date.today(), s, e, st) for s, e, st in runs]
        with self._log_lock:
            self.append("meta.meta_dds_loads", self.spark.createDataFrame(rows, schemas.LOAD_AUDIT))


def day_key(d: dt.date | None) -> int | None:
    return None if d is None else int(d.strftime("%Y%m%d"))


__all__ = ["Warehouse", "TABLES", "TableSpec", "date_key", "day_key"]
