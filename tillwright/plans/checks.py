"""Data-quality checks over stored tables and the load audit.

Constraints the warehouse cannot declare on Parquet (foreign keys, allowed
values, calendar coverage) become queries that return violating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.settings import CALENDAR_END, CALENDAR_START, CUSTOMER_TYPES, GENDERS, STATUS_OK


def _flag(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))


def orphan_references(invoices, products, branches, shoppers, product_lines) -> DataFrame:
    inv = (invoices.select("invoice_id", "branch_id", "customer_id", "product_id", "date")
           .join(_flag(branches, "branch_id"), "branch_id", "left")
           .join(_flag(shoppers, "customer_id"), "customer_id", "left")
           .join(_flag(products, "product_id"), "product_id", "left"))
    checks = F.array(
        F.when(F.col("branch_id").isNotNull() & F.col("_has_branch_id").isNull(),
               F.struct(F.lit("branch").alias("reference"), F.col("branch_id").cast("string").alias("value"))),
        F.when(F.col("customer_id").isNotNull() & F.col("_has_customer_id").isNull(),
               F.struct(F.lit("customer").alias("reference"), F.col("customer_id").cast("string").alias("value"))),
        F.when(F.col("product_id").isNotNull() & F.col("_has_product_id").isNull(),
               F.struct(F.lit("product").alias("reference"), F.col("product_id").cast("string").alias("value"))),
        F.when(F.col("date").isNotNull() & ~F.col("date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)),
               F.struct(F.lit("date").alias("reference"), F.date_format("date", "yyyy-MM-dd").alias("value"))),
    )
    from_invoices = (inv.select(F.col("invoice_id").alias("row_key"), F.explode(F.array_compact(checks)).alias("v"))
                     .select(F.lit("invoices").alias("source"), "row_key", "v.reference", "v.value"))
    from_products = (products.select("product_id", "product_line_id")
                     .join(_flag(product_lines, "product_line_id"), "product_line_id", "left")
                     .where(F.col("product_line_id").isNotNull() & F.col("_has_product_line_id").isNull())
                     .select(F.lit("products").alias("source"), F.col("product_id").cast("string").alias("row_key"),
                             F.lit("product_line").alias("reference"),
                             F.col("product_line_id").cast("string").alias("value")))
    return from_invoices.unionByName(from_products)


def holiday_coverage_check(invoices, holiday_dates) -> DataFrame:
    per = (invoices.where(F.col("date").isNotNull()).groupBy(F.year("date").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("invoices")))
    hol = (holiday_dates.select("holiday_date").distinct()
           .groupBy(F.year("holiday_date").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("holidays")))
    return (per.join(hol, "year", "left")
            .select("year", "invoices", F.coalesce("holidays", F.lit(0)).alias("holidays"))
            .withColumn("covered", F.col("holidays") > 0))


def change_feed_problems(changes: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every change row with its first failing check, or NULL when it passes."""
    known = shoppers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    variants = (changes.groupBy("customer_id", "changed_on")
                .agg(F.count_distinct(F.struct("customer_type", "gender")).alias("_variants")))
    j = changes.join(known, "customer_id", "left").join(variants, ["customer_id", "changed_on"], "left")
    allowed = (F.coalesce(F.col("customer_type").isin(*CUSTOMER_TYPES), F.lit(False))
               & F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False)))
    problem = (F.when(F.col("_known").isNull(), "unknown_customer").when(~allowed, "allowed")
               .when(F.col("_variants") > 1, "conflict"))
    return j.select("customer_id", "customer_type", "gender", "changed_on", "recorded_at",
                    problem.alias("problem"))


def change_feed_check(changes: DataFrame, shoppers: DataFrame) -> DataFrame:
    return change_feed_problems(changes, shoppers).where(F.col("problem").isNotNull())


def load_status_summary(load_log: DataFrame) -> DataFrame:
    return (load_log.groupBy("status")
            .agg(F.count(F.lit(1)).alias("loads"), F.min("load_date").alias("first_load"),
                 F.max("load_date").alias("last_load")))


def load_watermark(load_log: DataFrame, invoices: DataFrame) -> DataFrame:
    """High-water mark and the window the next incremental load covers (one row)."""
    hw = load_log.where(F.col("status") == STATUS_OK).agg(
        F.date_add(F.max("end_date_nds"), 1).alias("watermark"))
    bounds = invoices.agg(F.min("date").alias("_lo"), F.max("date").alias("window_end"))
    win = (hw.crossJoin(bounds)
           .withColumn("window_start", F.coalesce("watermark", "_lo")))
    start, end = win.select("window_start", "window_end").first()  # As literals they reach the scan.
    pending = (invoices.where(F.col("date").between(F.lit(start), F.lit(end)))
               .agg(F.count(F.lit(1)).alias("pending_invoices")))
    return win.crossJoin(pending).select("watermark", "window_start", "window_end", "pending_invoices")


def covered_dates(load_log: DataFrame) -> DataFrame:
    ok = load_log.where((F.col("status") == STATUS_OK) & F.col("start_date_nds").isNotNull()
                        & F.col("end_date_nds").isNotNull() & (F.col("start_date_nds") <= F.col("end_date_nds")))
    return ok.select(F.explode(F.sequence("start_date_nds", "end_date_nds")).alias("date")).distinct()


def load_gap_report(load_log: DataFrame, invoices: DataFrame) -> DataFrame:
    covered = covered_dates(load_log)
    high = covered.agg(F.max("date").alias("_high"))
    per = (invoices.where(F.col("date").isNotNull()).groupBy("date")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("quantity").cast("bigint").alias("quantity")))
    return (per.crossJoin(F.broadcast(high)).where(F.col("date") <= F.col("_high"))
            .join(covered, "date", "left_anti").select("date", "invoices", "quantity"))


ORPHAN_REFERENCES_SQL = """
SELECT 'invoices' AS source, invoice_id AS row_key, 'branch' AS reference, CAST(branch_id AS VARCHAR) AS value
FROM invoices WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL
SELECT 'invoices', invoice_id, 'customer', CAST(customer_id AS VARCHAR)
FROM invoices WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
UNION ALL
SELECT 'invoices', invoice_id, 'product', CAST(product_id AS VARCHAR)
FROM invoices WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'invoices', invoice_id, 'date', strftime(date, '%Y-%m-%d')
FROM invoices WHERE date IS NOT NULL AND date NOT BETWEEN DATE '2010-01-01' AND DATE '2030-01-01'
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), 'product_line', CAST(product_line_id AS VARCHAR)
FROM products WHERE product_line_id IS NOT NULL AND product_line_id NOT IN (SELECT product_line_id FROM product_lines)
"""

HOLIDAY_COVERAGE_CHECK_SQL = """
WITH h AS (SELECT CAST(year(holiday_date) AS INTEGER) AS year, count(DISTINCT holiday_date) AS holidays
           FROM holiday_dates GROUP BY 1)
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS invoices, coalesce(any_value(h.holidays), 0) AS holidays,
  coalesce(any_value(h.holidays), 0) > 0 AS covered
FROM invoices LEFT JOIN h ON h.year = year(invoices.date) WHERE date IS NOT NULL GROUP BY 1
"""

CHANGE_FEED_CHECK_SQL = """
WITH v AS (SELECT customer_id, changed_on, count(DISTINCT (customer_type, gender)) AS n
           FROM shopper_changes GROUP BY ALL),
p AS (SELECT c.*, CASE
        WHEN c.customer_id NOT IN (SELECT customer_id FROM shoppers) THEN 'unknown_customer'
        WHEN NOT (coalesce(c.customer_type IN ('Member', 'Normal'), false)
                  AND coalesce(c.gender IN ('Male', 'Female'), false)) THEN 'allowed'
        WHEN v.n > 1 THEN 'conflict' END AS problem
      FROM shopper_changes c JOIN v USING (customer_id, changed_on))
SELECT customer_id, customer_type, gender, changed_on, recorded_at, problem FROM p WHERE problem IS NOT NULL
"""

LOAD_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS loads, min(load_date) AS first_load, max(load_date) AS last_load FROM load_log GROUP BY 1
"""

LOAD_WATERMARK_SQL = """
WITH w AS (SELECT CAST(max(end_date_nds) + INTERVAL 1 DAY AS DATE) AS watermark FROM load_log WHERE status = 'ok'),
b AS (SELECT min(date) AS lo, max(date) AS window_end FROM invoices),
x AS (SELECT watermark, coalesce(watermark, lo) AS window_start, window_end FROM w, b)
SELECT watermark, window_start, window_end,
  (SELECT count(*) FROM invoices WHERE date BETWEEN x.window_start AND x.window_end) AS pending_invoices
FROM x
"""

LOAD_GAP_REPORT_SQL = """
WITH c AS (SELECT DISTINCT CAST(unnest(generate_series(start_date_nds, end_date_nds, INTERVAL 1 DAY)) AS DATE) AS date
           FROM load_log WHERE status = 'ok' AND start_date_nds IS NOT NULL AND end_date_nds IS NOT NULL
             AND start_date_nds <= end_date_nds)
SELECT date, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS quantity
FROM invoices
WHERE date IS NOT NULL AND date <= (SELECT max(date) FROM c) AND date NOT IN (SELECT date FROM c)
GROUP BY date
"""
