"""Stateful warehouse loads: entities, invoices, dimensions, fact, mart and audit.

Every load validates before it writes, changes its tables together or not at
all, and appends its audit row last.  A load stopped at any point and run again
therefore converges to the same tables as one uninterrupted run, and a stopped
attempt never leaves an 'ok' audit row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.parsing import parse_mdy_date
from tillwright.operators.keys import max_id
from tillwright.plans import normalize, star
from tillwright.plans.feed import distinct_lines, type_feed
from tillwright.plans.mart import MART_SALES_SQL, mart_rows
from tillwright.plans.publication import Publication, finish_stopped
from tillwright.plans.star import FACT_FULL_SQL
from tillwright.plans.warehouse import TABLES, Warehouse
from tillwright.settings import CALENDAR_END, CALENDAR_START, DEFAULT_CUSTOMERS, STATUS_OK


class LoadInterrupted(BaseException):
    """Raised by a step callback to stop a load the way a crash would: nothing is audited."""


class LoadCheckFailed(Exception):
    pass


# -- normalised layer -----------------------------------------------------------
def load_entities(wh: Warehouse, raw: DataFrame, customers: int = DEFAULT_CUSTOMERS) -> DataFrame:
    """Append branches, product lines and products first seen in `raw`; generate
    customers only while the register is empty.  Returns rows added per table."""
    spark = wh.spark
    before = {n: wh.read(n).count() for n in ("nds.branch", "nds.product_line", "nds.product", "nds.customer")}
    added = {}
    branches = normalize.new_branches(raw, wh.read("nds.branch")).checkpoint(eager=True)
    added["nds.branch"] = branches.count()
    if added["nds.branch"]:
        wh.append("nds.branch", branches)
    lines = normalize.new_product_lines(raw, wh.read("nds.product_line")).checkpoint(eager=True)
    added["nds.product_line"] = lines.count()
    if added["nds.product_line"]:
        wh.append("nds.product_line", lines)
    products = normalize.new_products(raw, wh.read("nds.product"), wh.read("nds.product_line")).checkpoint(eager=True)
    added["nds.product"] = products.count()
    if added["nds.product"]:
        wh.append("nds.product", products)
    added["nds.customer"] = 0
    if before["nds.customer"] == 0:
        generated = normalize.generate_customers(spark, raw, customers).checkpoint(eager=True)
        added["nds.customer"] = generated.count()
        wh.append("nds.customer", generated)
    after = {n: before[n] + added[n] for n in before}
    names = {"nds.branch": "branches", "nds.product_line": "product_lines", "nds.product": "products",
             "nds.customer": "shoppers"}
    rows = [(names[n], after[n] - before[n], after[n]) for n in before]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_after bigint")


def quarantine(wh: Warehouse, rejects: DataFrame, today: dt.date | None) -> None:
    wh.append("meta.feed_rejects", rejects.withColumn("rejected_on", F.lit(today or dt.date.today())))


def customer_slots(wh: Warehouse) -> DataFrame:
    """The stored numbers of customers among their likes; only customers new since the last load are ranked.

    New ids lie above all earlier ones, so earlier customers keep their numbers.
    """
    numbered = wh.read("nds.customer_slot")
    fresh = wh.read("nds.customer").where(F.col("customer_id") > max_id(numbered, "customer_id"))
    if not fresh.isEmpty():
        wh.append("nds.customer_slot", normalize.customer_slots(fresh, numbered))
    return wh.read("nds.customer_slot")


def load_invoices(wh: Warehouse, raw: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Append new keyed invoices from `raw`, quarantining failing lines; returns the new rows."""
    finish_stopped(wh)
    classified = normalize.classify_feed_for_load(raw, wh.read("nds.invoice"), wh.read("nds.branch"),
                                                  customer_slots(wh), wh.read("nds.product"))
    new = normalize.new_invoices(classified)
    wh.append("nds.invoice", new)
    quarantine(wh, normalize.rejected_lines(classified), today)
    return new


def resent_lines(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """What the feed adds to the stored invoices or changes in them; see `normalize.classify_resent_lines`."""
    return normalize.classify_resent_lines(raw, wh.read("nds.invoice"), wh.read("nds.branch"),
                                           customer_slots(wh), wh.read("nds.product"))


def upsert_invoices(wh: Warehouse, raw: DataFrame, today: dt.date | None = None) -> None:
    """Merge the latest valid version of each re-sent id into the invoice table."""
    finish_stopped(wh)
    classified = resent_lines(wh, raw)
    wh.upsert("nds.invoice", normalize.new_invoices(classified))
    quarantine(wh, normalize.rejected_lines(classified), today)


# -- dimensions -----------------------------------------------------------------
def build_dimensions(wh: Warehouse, invoices: DataFrame, contiguous_tiers: bool = False) -> dict[str, DataFrame]:
    """Customer, branch and product dimension, with tiers by the given invoices."""
    return {
        "customer": star.dim_customer(wh.read("nds.customer"), invoices, contiguous_tiers),
        "branch": star.dim_branch(wh.read("nds.branch")),
        "product": star.dim_product(wh.read("nds.product"), wh.read("nds.product_line")),
    }


def _violations(name: str, df: DataFrame) -> tuple[int, int]:
    key = TABLES[f"dds_dim.{name}"].key
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(key).alias("keyed"),
            F.count_distinct(key).alias("keys")]
    if name == "branch":
        aggs.append(F.count(F.when(F.length(F.rtrim("branch_name")) > 1, 1)).alias("wide"))
    r = df.agg(*aggs).first()
    bad = (r["rows"] - r["keyed"]) + (r["keyed"] - r["keys"]) + (r["wide"] if name == "branch" else 0)
    return int(r["rows"]), int(bad)


def dim_load(wh: Warehouse, today: dt.date | None = None, contiguous_tiers: bool = False,
             on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Build the three dimensions, check them, and replace all three or none.

    When a check refuses them, the error log gets the cause and no table changes. Any other error is logged too, leaves
    the tables as they were, and is raised.
    """
    change = Publication(wh, on_step)
    try:
        stats = {name: _violations(name, change.replace(f"dds_dim.{name}", df))
                 for name, df in build_dimensions(wh, wh.read("nds.invoice"), contiguous_tiers).items()}
        causes = [f"{bad} violations in dimension {n}" for n, (_, bad) in stats.items() if bad]
        if causes:
            change.discard()
            wh.log_error("dim_load", "; ".join(causes), today)
        else:
            change.publish()
    except Exception as e:
        wh.log_error("dim_load", _message(e), today)
        raise
    rows = [(n, rows, bad, not causes) for n, (rows, bad) in stats.items()]
    return wh.spark.createDataFrame(rows, "dimension string, rows_built bigint, violations bigint, written boolean")


def write_calendar(wh: Warehouse, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Store the calendar in date order, so its files carry tight date ranges."""
    wh.overwrite("dds_dim.date", star.dim_date(wh.spark, wh.read("nds.holiday"), start, end).orderBy("date"))


# -- fact, mart and audit ---------------------------------------------------------
@dataclass
class LoadRun:
    mode: str
    window_start: dt.date | None
    window_end: dt.date | None
    status: str
    fact_rows: int
    refused: bool = False  # A check refused the rows; any other failure is an error.

    def to_df(self, spark) -> DataFrame:
        schema = "mode string, window_start date, window_end date, status string, fact_rows bigint"
        return spark.createDataFrame([(self.mode, self.window_start, self.window_end, self.status,
                                       self.fact_rows)], schema)


def watermark(wh: Warehouse) -> dt.date | None:
    """Day after the latest end date of a load whose status is exactly 'ok'."""
    r = (wh.read("meta.meta_dds_loads").where(F.col("status") == STATUS_OK)
         .agg(F.max("end_date_nds").alias("m")).first())
    return None if r["m"] is None else r["m"] + dt.timedelta(days=1)


def _message(e: BaseException) -> str:
    text = str(e).strip().splitlines()
    return text[0] if text else type(e).__name__


def mart_of(wh: Warehouse, fact: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return mart_rows(fact, wh.read("dds_dim.branch"), wh.read("dds_dim.customer"), wh.read("dds_dim.product"),
                     wh.read("dds_dim.date"), lo, hi)


def _window(wh: Warehouse, mode: str) -> tuple[dt.date | None, dt.date | None]:
    """Dates of a full or incremental load."""
    b = wh.read("nds.invoice").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return b["lo"] if mode == "full" else (watermark(wh) or b["lo"]), b["hi"]


#: What a fact load tells `on_step` once each table has changed.
_STEPS = {"dds_fact.invoice": "fact", "data_mart.sales": "mart"}


def fact_load(wh: Warehouse, initial: str = "0", date_start: dt.date | None = None,
              date_end: dt.date | None = None, today: dt.date | None = None,
              on_step: Callable[[str], None] | None = None, moved_from: set[int] | None = None) -> LoadRun:
    """Full ('1'), incremental (no dates) or range (both dates) fact load, then mart and audit.

    A range load's end date also moves the high-water mark used by later
    incremental loads, even for a past or future window.  Exactly one date is
    an error raised before anything is written.  On any error fact and mart
    return together to their earlier state.  `moved_from` is that of
    `Publication.upsert`, for both tables.
    """
    if initial != "1" and (date_start is None) != (date_end is None):
        raise ValueError("a range load needs both date_start and date_end")
    mode = "full" if initial == "1" else ("incremental" if date_start is None else "range")
    step = on_step or (lambda _name: None)
    change = Publication(wh, lambda table: step(_STEPS.get(table, table)))
    start, end = date_start, date_end
    try:
        if mode != "range":
            start, end = _window(wh, mode)
        dated = start is not None and end is not None and start <= end
        count = 0
        if dated or mode == "full":
            rows = wh.read("nds.invoice") if mode == "full" else wh.read_window("nds.invoice", start, end)
            problem = star.describe_violations(star.fact_violations(
                rows, wh.read("dds_dim.branch"), wh.read("dds_dim.customer"), wh.read("dds_dim.product")).first())
            if problem:
                raise LoadCheckFailed(problem)
            new = star.fact_rows(rows, wh.read("nds.product"))
            by_date = wh.exists("nds.invoice")  # Else the rows come from an export, in any order.
            fact = (change.replace("dds_fact.invoice", new, by_date) if mode == "full" else
                    change.upsert("dds_fact.invoice", new, moved_from=moved_from, in_place=by_date))
            count = fact.count()
            if dated:
                change.upsert("data_mart.sales", mart_of(wh, fact, start, end), moved_from=moved_from, in_place=True)
        change.publish()
        wh.audit(start, end, STATUS_OK, today)
        return LoadRun(mode, start, end, STATUS_OK, count)
    except Exception as e:
        status = _message(e)
        wh.audit(start, end, status, today)
        wh.log_error("fact_load", status, today)
        return LoadRun(mode, start, end, status, 0, isinstance(e, LoadCheckFailed))


def rerun_after_stop(wh: Warehouse, stop_at: str, **load_args) -> LoadRun:
    """Run a load that stops after step `stop_at`, then run it again to completion."""
    def stop(name: str) -> None:
        if name == stop_at:
            raise LoadInterrupted(f"stopped after {name}")

    try:
        fact_load(wh, on_step=stop, **load_args)
    except LoadInterrupted:
        pass
    return fact_load(wh, **load_args)


def month_windows(lo: dt.date, hi: dt.date) -> list[tuple[dt.date, dt.date]]:
    out = []
    m = dt.date(lo.year, lo.month, 1)
    while m <= hi:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append((m, nxt - dt.timedelta(days=1)))
        m = nxt
    return out


def _spread_partitions(wh: Warehouse) -> list[tuple[int, int]]:
    """Pairs of partitions in which the invoice table, the fact and the mart hold the same invoice."""
    places = wh.stored("nds.invoice").select("invoice_id", wh.part)
    for name in _STEPS:
        if wh.exists(name):
            places = places.union(wh.stored(name).select("invoice_id", wh.part))
    spread = (places.groupBy("invoice_id").agg(F.min(wh.part).alias("_first"), F.max(wh.part).alias("_last"))
              .where("_first < _last").select("invoice_id"))
    parts = places.join(spread, "invoice_id").groupBy("invoice_id").agg(F.collect_set(wh.part).alias("_parts"))
    pairs = parts.select(F.explode("_parts").alias("_one"), "_parts").select("_one", F.explode("_parts").alias("_other"))
    return [(r["_one"], r["_other"]) for r in pairs.where("_one <> _other").distinct().collect()]


def backfill_by_month(wh: Warehouse, today: dt.date | None = None,
                      on_step: Callable[[str], None] | None = None, together: int = 1) -> list[LoadRun]:
    """One range load per calendar month, from the month of the earliest invoice to that of the latest.

    The audit log is its memory: months that it has loaded today are not loaded again, so after a stop it goes on where
    it was. Once all months are done, the next call starts over. Returns the loads of this call.

    Invoices are stored by month first, and one look at all tables finds those that have moved between months. Each load
    then reads and writes its own month, and months that its invoices come from. Up to `together` loads run at the same
    time, but months that share an invoice are loaded one after another.
    """
    today = today or dt.date.today()
    lo, hi = _window(wh, "full")
    if lo is None:
        return []
    windows = month_windows(lo, hi)
    log = wh.read("meta.meta_dds_loads").where((F.col("load_date") == F.lit(today)) & (F.col("status") == STATUS_OK))
    loaded = log.groupBy("start_date_nds", "end_date_nds").count().collect()
    times = {(r["start_date_nds"], r["end_date_nds"]): r["count"] for r in loaded}
    before = min(times.get(w, 0) for w in windows)
    finish_stopped(wh)
    wh.own("nds.invoice")
    spread = _spread_partitions(wh)

    def load(lo: dt.date, hi: dt.date) -> LoadRun:
        moved_from = {other for one, other in spread if wh.part_of(lo) <= one <= wh.part_of(hi)}
        return fact_load(wh, "0", lo, hi, today, on_step, moved_from)

    due = [w for w in windows if times.get(w, 0) == before]
    shared = {one for one, _ in spread}
    alone = [w for w in due if together == 1 or any(wh.part_of(w[0]) <= part <= wh.part_of(w[1]) for part in shared)]
    runs = {w: load(*w) for w in alone}
    with ThreadPoolExecutor(together) as pool:
        others = [w for w in due if w not in runs]
        runs.update(zip(others, pool.map(lambda w: load(*w), others)))
    return [runs[w] for w in due]


def hold_back(raw: DataFrame) -> DataFrame:
    """Feed lines with `reason`, NULL unless a later layer must refuse them: 'wide_branch' (the branch dimension holds
    one-letter names) or 'outside_calendar'."""
    date = parse_mdy_date(F.col("date"))
    return raw.withColumn("reason", F.when(F.length(F.rtrim("branch")) > 1, "wide_branch").when(
        ~date.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), "outside_calendar"))


def warehouse_run(wh: Warehouse, raw: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Raw feed to entities, invoices, dimensions, calendar, fact, mart and audit, in order.

    Lines that the dimensions or the fact would refuse are quarantined first. The run ends at the first step that
    fails. While the fact table is empty, all invoices are loaded, whatever the audit log says.
    """
    wh.init()
    steps = []

    def done(step: str, rows: int | None, status: str = STATUS_OK) -> bool:
        steps.append((step, int(rows or 0), status))
        return status == STATUS_OK

    def run() -> None:
        checked = hold_back(raw)
        held = type_feed(distinct_lines(checked.where("reason is not null"))).checkpoint()
        quarantine(wh, held, today)
        done("held_back", held.count())
        lines = checked.where("reason is null").drop("reason")
        done("entities", load_entities(wh, lines).agg(F.sum("rows_added")).first()[0])
        before = wh.read("nds.invoice").count()
        load_invoices(wh, lines, today)
        done("invoices", wh.read("nds.invoice").count() - before)
        dims = dim_load(wh, today).agg(F.sum("rows_built").alias("rows"), F.min("written").alias("written")).first()
        if not done("dimensions", dims["rows"], STATUS_OK if dims["written"] else "dimension checks failed"):
            return
        write_calendar(wh)
        done("calendar", wh.read("dds_dim.date").count())
        load = fact_load(wh, "1" if wh.read("dds_fact.invoice").isEmpty() else "0", today=today)
        if done(f"fact_{load.mode}", load.fact_rows, load.status):
            done("mart", wh.read("data_mart.sales").count())

    run()
    return wh.spark.createDataFrame(steps, "step string, rows bigint, status string")


# ----------------------------------------------------------------------------
# DuckDB twins of loads run on a fresh warehouse holding the exported tables.

FACT_INCREMENTAL_SQL = f"""
WITH hw AS (SELECT CAST(max(end_date_nds) + INTERVAL 1 DAY AS DATE) AS s FROM load_log WHERE status = 'ok'),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM invoices)
SELECT f.* FROM ({FACT_FULL_SQL}) f, hw, b
WHERE f.date_id BETWEEN CAST(strftime(coalesce(hw.s, b.lo), '%Y%m%d') AS INTEGER)
                    AND CAST(strftime(b.hi, '%Y%m%d') AS INTEGER)
"""

FACT_RANGE_SQL = f"""
WITH b AS (SELECT max(date) AS hi FROM invoices)
SELECT f.* FROM ({FACT_FULL_SQL}) f, b
WHERE f.date_id BETWEEN CAST(strftime(date_trunc('month', b.hi), '%Y%m%d') AS INTEGER)
                    AND CAST(strftime(b.hi, '%Y%m%d') AS INTEGER)
"""

FACT_LOAD_SQL = """
WITH hw AS (SELECT CAST(max(end_date_nds) + INTERVAL 1 DAY AS DATE) AS s FROM load_log WHERE status = 'ok'),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM invoices),
w AS (SELECT coalesce(hw.s, b.lo) AS window_start, b.hi AS window_end FROM hw, b)
SELECT 'incremental' AS mode, window_start, window_end, 'ok' AS status,
  (SELECT count(*) FROM invoices WHERE date BETWEEN w.window_start AND w.window_end) AS fact_rows
FROM w
"""

DIM_LOAD_SQL = """
SELECT 'customer' AS dimension, count(*) AS rows_built, 0 AS violations, true AS written FROM shoppers
UNION ALL SELECT 'branch', count(*), 0, true FROM branches
UNION ALL SELECT 'product', count(*), 0, true FROM products
"""

FACT_LOAD_RESTART_SQL = f"""
WITH hw AS (SELECT CAST(max(end_date_nds) + INTERVAL 1 DAY AS DATE) AS s FROM load_log WHERE status = 'ok'),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM invoices)
SELECT m.* FROM ({MART_SALES_SQL}) m, hw, b WHERE m.date BETWEEN coalesce(hw.s, b.lo) AND b.hi
"""

MART_BACKFILL_BY_MONTH_SQL = MART_SALES_SQL
