"""Job entry points: each takes a SparkSession and a folder of exported tables.

Read-only reports return their result lazily.  Jobs that load the warehouse
build a fresh warehouse under the shared checkpoint folder, import the
exported tables, run the load and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.plans import approx, checks, deliveries, feed, history, loads, mart, normalize, repairs, reports, star
from tillwright.plans.warehouse import Warehouse
from tillwright.session import new_run_folder, session_time_zone
from tillwright.settings import STATUS_OK
from tillwright.sources.csv_stage import bulk_load_csv, write_headerless_csv
from tillwright.sources.tables import TableFolder


def _mart_over_calendar(spark: SparkSession, t: TableFolder) -> DataFrame:
    # Bound the invoice date itself so the filter reaches the Parquet scan.
    dated = t.invoices.where(F.col("date").between(F.lit(loads.CALENDAR_START), F.lit(loads.CALENDAR_END)))
    fact = star.fact_rows(dated, t.products)
    return mart.mart_rows(fact, star.dim_branch(t.branches), star.dim_customer(t.shoppers, t.invoices),
                          star.dim_product(t.products, t.product_lines),
                          star.dim_date(spark, t.holiday_dates))


# -- star schema and mart, computed without writing --------------------------
def sales_by_city_line_tier_year(spark: SparkSession, folder: str) -> DataFrame:
    return mart.sales_by_city_line_tier_year(_mart_over_calendar(spark, TableFolder(spark, folder)))


def mart_rollup_by_week(spark, folder):
    return mart.mart_rollup_by_week(_mart_over_calendar(spark, TableFolder(spark, folder)))


def dim_customer(spark, folder):
    t = TableFolder(spark, folder)
    return star.dim_customer(t.shoppers, t.invoices)


def customer_tier_contiguous(spark, folder):
    t = TableFolder(spark, folder)
    return star.dim_customer(t.shoppers, t.invoices, contiguous=True)


def dim_branch(spark, folder):
    return star.dim_branch(TableFolder(spark, folder).branches)


def dim_product(spark, folder):
    t = TableFolder(spark, folder)
    return star.dim_product(t.products, t.product_lines)


def invoice_measures(spark, folder):
    t = TableFolder(spark, folder)
    return star.invoice_measures(t.invoices, t.products)


# -- sales reports -------------------------------------------------------------
def branch_revenue_share(spark, folder):
    t = TableFolder(spark, folder)
    return reports.branch_revenue_share(t.invoices, t.products, t.branches)


def running_revenue_by_branch(spark, folder):
    t = TableFolder(spark, folder)
    return reports.running_revenue_by_branch(t.invoices, t.products)


def month_over_month_growth(spark, folder):
    t = TableFolder(spark, folder)
    return reports.month_over_month_growth(t.invoices, t.products, t.branches)


def quantity_histogram(spark, folder):
    return reports.quantity_histogram(TableFolder(spark, folder).invoices)


def gross_margin_by_line_month(spark, folder):
    t = TableFolder(spark, folder)
    return reports.gross_margin_by_line_month(t.invoices, t.products, t.product_lines)


def active_customers_by_month(spark, folder):
    return reports.active_customers_by_month(TableFolder(spark, folder).invoices)


def customer_cohort_retention(spark, folder):
    t = TableFolder(spark, folder)
    return reports.customer_cohort_retention(t.invoices, t.products)


def hot_product_share(spark, folder):
    return reports.hot_product_share(TableFolder(spark, folder).invoices)


def branch_daily_ratings(spark, folder):
    return reports.branch_daily_ratings(TableFolder(spark, folder).invoices)


def daily_sales_by_branch(spark, folder):
    t = TableFolder(spark, folder)
    return reports.daily_sales_by_branch(t.invoices, t.products)


def monthly_sales_by_city(spark, folder):
    t = TableFolder(spark, folder)
    return reports.monthly_sales_by_city(t.invoices, t.products, t.branches)


def weekly_sales_iso(spark, folder):
    t = TableFolder(spark, folder)
    return reports.weekly_sales_iso(t.invoices, t.products)


def holiday_vs_workday_sales(spark, folder):
    t = TableFolder(spark, folder)
    return reports.holiday_vs_workday_sales(t.invoices, t.products, t.holiday_dates)


def payment_mix_by_city_month(spark, folder):
    t = TableFolder(spark, folder)
    return reports.payment_mix_by_city_month(t.invoices, t.products, t.branches)


def rating_by_product_line(spark, folder):
    t = TableFolder(spark, folder)
    return reports.rating_by_product_line(t.invoices, t.products, t.product_lines)


def top_products_by_revenue(spark, folder):
    t = TableFolder(spark, folder)
    return reports.top_products_by_revenue(t.invoices, t.products, t.product_lines)


def top_customers_by_quantity(spark, folder):
    t = TableFolder(spark, folder)
    return reports.top_customers_by_quantity(t.invoices, t.shoppers)


def tier_distribution(spark, folder):
    t = TableFolder(spark, folder)
    return reports.tier_distribution(t.invoices, t.shoppers, t.products)


def customer_ltv(spark, folder):
    t = TableFolder(spark, folder)
    return reports.customer_ltv(t.invoices, t.products, t.shoppers)


# -- raw feed reports ----------------------------------------------------------
def feed_quality_report(spark, folder):
    return feed.feed_quality_report(TableFolder(spark, folder).invoice_feed)


def feed_file_volume(spark, folder):
    return feed.feed_file_volume(TableFolder(spark, folder).invoice_feed)


def duplicate_invoice_ids(spark, folder):
    t = TableFolder(spark, folder)
    return feed.duplicate_invoice_ids(t.invoice_feed, t.invoices)


def late_arrival_report(spark, folder):
    t = TableFolder(spark, folder)
    return feed.late_arrival_report(t.invoice_feed, t.load_log, session_time_zone(spark))


def feed_warehouse_reconcile(spark, folder):
    t = TableFolder(spark, folder)
    return feed.feed_warehouse_reconcile(t.invoice_feed, t.invoices)


def branch_city_conflicts(spark, folder):
    t = TableFolder(spark, folder)
    return feed.branch_city_conflicts(t.invoice_feed, t.branches)


def price_collision_report(spark, folder):
    t = TableFolder(spark, folder)
    return feed.price_collision_report(t.products, t.invoice_feed)


# -- stored-table checks and load audit ------------------------------------------
def orphan_references(spark, folder):
    t = TableFolder(spark, folder)
    return checks.orphan_references(t.invoices, t.products, t.branches, t.shoppers, t.product_lines)


def holiday_coverage_check(spark, folder):
    t = TableFolder(spark, folder)
    return checks.holiday_coverage_check(t.invoices, t.holiday_dates)


def load_status_summary(spark, folder):
    return checks.load_status_summary(TableFolder(spark, folder).load_log)


def load_watermark(spark, folder):
    t = TableFolder(spark, folder)
    return checks.load_watermark(t.load_log, t.invoices)


def load_gap_report(spark, folder):
    t = TableFolder(spark, folder)
    return checks.load_gap_report(t.load_log, t.invoices)


# -- normalised layer loads ----------------------------------------------------------
def feed_ingest(spark, folder):
    """Type and check every feed line; valid lines and quarantined lines are written apart."""
    wh = Warehouse.fresh(spark, "feed-ingest")
    typed = feed.type_feed(TableFolder(spark, folder).invoice_feed).checkpoint(eager=True)
    wh.append("stage.invoice_lines", typed.where(F.col("problem").isNull()), gather=True)
    wh.append("meta.feed_rejects", typed.where(F.col("problem").isNotNull())
              .withColumn("reason", F.col("problem")).withColumn("rejected_on", F.current_date()))
    valid = wh.read("stage.invoice_lines")
    rejected = schemas.conform(wh.read("meta.feed_rejects"), schemas.TYPED_FEED)
    return valid.unionByName(rejected)


def nds_entities_load(spark, folder):
    wh = Warehouse.from_export(spark, folder, "entities")
    return loads.load_entities(wh, TableFolder(spark, folder).invoice_feed)


def nds_branch(spark, folder):
    wh = Warehouse.from_export(spark, folder, "nds-branch")
    wh.append("nds.branch", normalize.new_branches(TableFolder(spark, folder).invoice_feed, wh.read("nds.branch")))
    return wh.read("nds.branch")


def nds_product_line(spark, folder):
    wh = Warehouse.from_export(spark, folder, "nds-line")
    raw = TableFolder(spark, folder).invoice_feed
    wh.append("nds.product_line", normalize.new_product_lines(raw, wh.read("nds.product_line")))
    return wh.read("nds.product_line")


def nds_product(spark, folder):
    wh = Warehouse.from_export(spark, folder, "nds-product")
    raw = TableFolder(spark, folder).invoice_feed
    wh.append("nds.product_line", normalize.new_product_lines(raw, wh.read("nds.product_line")))
    wh.append("nds.product", normalize.new_products(raw, wh.read("nds.product"), wh.read("nds.product_line")))
    return (wh.read("nds.product").join(wh.read("nds.product_line"), "product_line_id", "left")
            .select("product_id", "product_line_id", "product_line_name", "unit_price",
                    "gross_margin_percentage", "effective_from", "effective_to"))


def nds_customer(spark, folder):
    """A fresh register of generated customers, written once."""
    wh = Warehouse.fresh(spark, "nds-customer")
    wh.append("nds.customer", normalize.generate_customers(spark, TableFolder(spark, folder).invoice_feed))
    return wh.read("nds.customer")


def nds_invoice_load(spark, folder):
    wh = Warehouse.from_export(spark, folder, "invoice-load")
    return loads.load_invoices(wh, TableFolder(spark, folder).invoice_feed)


def invoice_upsert(spark, folder):
    wh = Warehouse.from_export(spark, folder, "invoice-upsert")
    loads.upsert_invoices(wh, TableFolder(spark, folder).invoice_feed)
    return wh.read("nds.invoice")


def product_match_natural_key(spark, folder):
    t = TableFolder(spark, folder)
    return normalize.product_match_natural_key(t.invoice_feed, t.products, t.product_lines)


def invoice_csv_roundtrip(spark, folder):
    """Stage invoices as a headerless CSV folder and bulk-load them back by position."""
    path = new_run_folder(spark, "invoice-csv")
    write_headerless_csv(TableFolder(spark, folder).invoices, path)
    return bulk_load_csv(spark, path, schemas.INVOICE)


# -- dimensions, fact and mart loads -----------------------------------------------------
def _require(run: loads.LoadRun) -> loads.LoadRun:
    """Raise unless the load succeeded or a check refused its rows, which leaves the tables as they were."""
    if run.status != STATUS_OK and not run.refused:
        raise RuntimeError(f"fact load failed: {run.status}")
    return run


def _loaded_warehouse(spark, folder, kind) -> Warehouse:
    wh = Warehouse.from_export(spark, folder, kind)
    loads.dim_load(wh)
    loads.write_calendar(wh)
    return wh


def dim_load(spark, folder):
    return loads.dim_load(Warehouse.from_export(spark, folder, "dim-load"))


def dim_date(spark, folder):
    wh = Warehouse.from_export(spark, folder, "dim-date")
    loads.write_calendar(wh)
    return wh.read("dds_dim.date")


def fact_full(spark, folder):
    wh = _loaded_warehouse(spark, folder, "fact-full")
    _require(loads.fact_load(wh, "1"))
    return wh.read("dds_fact.invoice")


def fact_incremental(spark, folder):
    wh = _loaded_warehouse(spark, folder, "fact-incremental")
    _require(loads.fact_load(wh))
    return wh.read("dds_fact.invoice")


def latest_month_window(invoices: DataFrame) -> tuple[dt.date, dt.date]:
    hi = invoices.agg(F.max("date")).first()[0]
    return dt.date(hi.year, hi.month, 1), hi


def fact_range(spark, folder):
    """Range load of the latest invoice month."""
    wh = _loaded_warehouse(spark, folder, "fact-range")
    lo, hi = latest_month_window(wh.read("nds.invoice"))
    _require(loads.fact_load(wh, "0", lo, hi))
    return wh.read("dds_fact.invoice")


def mart_sales(spark, folder):
    """Mart over the whole calendar: a full fact load refreshes the mart for the
    earliest to the latest invoice date, which the calendar check keeps inside it."""
    wh = _loaded_warehouse(spark, folder, "mart")
    _require(loads.fact_load(wh, "1"))
    return wh.read("data_mart.sales")


def fact_load(spark, folder):
    """The default call: an incremental load after the recorded history."""
    wh = _loaded_warehouse(spark, folder, "fact-load")
    return loads.fact_load(wh).to_df(spark)


def fact_load_restart(spark, folder):
    """An incremental load stopped after its fact write, then rerun; the mart of its window."""
    wh = _loaded_warehouse(spark, folder, "fact-restart")
    run = _require(loads.rerun_after_stop(wh, "fact"))
    if run.window_start is None or run.window_end is None or run.window_start > run.window_end:
        return wh.read("data_mart.sales").limit(0)
    return wh.read_window("data_mart.sales", run.window_start, run.window_end)


def mart_backfill_by_month(spark, folder):
    wh = _loaded_warehouse(spark, folder, "backfill")
    for run in loads.backfill_by_month(wh, together=6):
        _require(run)
    return wh.read("data_mart.sales")


def load_gap_repair(spark, folder):
    """Range loads of the dates that no load in the log covers."""
    return repairs.repair_load_gaps(_loaded_warehouse(spark, folder, "gap-repair"))


def mart_delta_load(spark, folder):
    """The feed merged into a loaded warehouse; the invoices that it adds or changes."""
    wh = _loaded_warehouse(spark, folder, "delta")
    _require(loads.fact_load(wh, "1"))
    return repairs.load_delta(wh, TableFolder(spark, folder).invoice_feed)


def dim_load_repair(spark, folder):
    """Dimensions loaded with the feed's branches, before and after their names are corrected."""
    wh = Warehouse.from_export(spark, folder, "dim-repair")
    wh.append("nds.branch", normalize.new_branches(TableFolder(spark, folder).invoice_feed, wh.read("nds.branch")))
    return repairs.repair_dimension_load(wh)


def feed_file_ledger(spark, folder):
    """The feed's files merged into the invoices, each once; what each of them brought."""
    wh = Warehouse.from_export(spark, folder, "files")
    return deliveries.load_files(wh, TableFolder(spark, folder).invoice_feed)


def quarantine_replay(spark, folder):
    """Failing feed lines, held back and then corrected; those that pass."""
    wh = Warehouse.from_export(spark, folder, "replay")
    repairs.ingest(wh, TableFolder(spark, folder).invoice_feed)
    return repairs.replay_quarantine(wh)


def warehouse_run(spark, folder):
    wh = Warehouse.from_export(spark, folder, "run")
    return loads.warehouse_run(wh, TableFolder(spark, folder).invoice_feed)


# -- customer history ------------------------------------------------------------
def scd2_customer(spark, folder):
    t = TableFolder(spark, folder)
    wh = Warehouse.fresh(spark, "history")
    wh.overwrite("nds.customer_history", history.customer_history(t.shoppers, t.shopper_changes))
    return wh.read("nds.customer_history")


def customer_history_merge(spark, folder, since=dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)):
    """The history of changes recorded before `since`, then brought up to date with the others; what that changed."""
    t = TableFolder(spark, folder)
    fresh = F.col("recorded_at") >= F.lit(since)
    wh = Warehouse.fresh(spark, "history-merge")
    wh.overwrite("nds.customer_history", history.customer_history(t.shoppers, t.shopper_changes.where(~fresh)))
    return history.merge_changes(wh, t.shoppers, t.shopper_changes, t.shopper_changes.where(fresh))


def change_feed_check(spark, folder):
    t = TableFolder(spark, folder)
    wh = Warehouse.fresh(spark, "change-check")
    wh.append("meta.change_rejects", checks.change_feed_check(t.shopper_changes, t.shoppers))
    return wh.read("meta.change_rejects")


def sales_by_customer_type_as_of(spark, folder):
    t = TableFolder(spark, folder)
    return history.sales_by_customer_type_as_of(t.invoices, t.products, t.shoppers, t.shopper_changes)


# -- approximate analytics ----------------------------------------------------------
def approx_active_customers_by_month(spark, folder):
    return approx.approx_active_customers_by_month(TableFolder(spark, folder).invoices)


def approx_total_quantiles_by_line(spark, folder):
    t = TableFolder(spark, folder)
    return approx.approx_total_quantiles_by_line(t.invoices, t.products, t.product_lines)


def approx_top_products(spark, folder):
    return approx.approx_top_products(TableFolder(spark, folder).invoices)


def approx_revenue_by_city_month(spark, folder):
    t = TableFolder(spark, folder)
    return approx.approx_revenue_by_city_month(t.invoices, t.products, t.branches)


# -- further warehouse reports ------------------------------------------------------
def hourly_sales_profile(spark, folder):
    t = TableFolder(spark, folder)
    return reports.hourly_sales_profile(t.invoices, t.products)


def load_rejects_by_reason(spark, folder):
    t = TableFolder(spark, folder)
    return normalize.load_rejects_by_reason(t.invoice_feed, t.invoices, t.branches, t.shoppers, t.products)
