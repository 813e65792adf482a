"""Star schema: customer, branch, product and calendar dimensions and the invoice fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.calendar import date_key, is_weekday, iso_week, iso_weekday, iso_year
from tillwright.functions.measures import sale_measures
from tillwright.functions.tiers import customer_tier
from tillwright.settings import CALENDAR_END, CALENDAR_START


def lifetime_quantity(invoices: DataFrame) -> DataFrame:
    """Sum of quantity per customer over every invoice, any date (partial aggregation)."""
    return invoices.groupBy("customer_id").agg(F.sum("quantity").alias("lifetime_quantity"))


def dim_customer(shoppers: DataFrame, invoices: DataFrame, contiguous: bool = False) -> DataFrame:
    ltv = lifetime_quantity(invoices)
    return (shoppers.join(ltv, "customer_id", "left")
            .select("customer_id", "customer_type", "gender",
                    customer_tier(F.col("lifetime_quantity"), contiguous).alias("customer_category"),
                    "effective_from", "effective_to"))


def dim_branch(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "branch_name", "branch_city")


def dim_product(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    return (products.join(product_lines, "product_line_id", "left")
            .select("product_id", "product_line_name", "effective_from", "effective_to"))


def dim_date(spark: SparkSession, holidays: DataFrame, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end]; holiday when the date is listed in `holidays`."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(0, days).select(d.alias("date"))
    listed = holidays.select(F.col("holiday_date").alias("date")).distinct().withColumn("_h", F.lit(1))
    return (cal.join(listed, "date", "left")
            .select(date_key(F.col("date")).alias("id"), "date",
                    F.date_format("date", "yyyy-MM-dd").alias("ansi_date"),
                    iso_weekday(F.col("date")).alias("day"),
                    iso_week(F.col("date")).alias("week_number"),
                    F.month("date").cast("int").alias("month"),
                    iso_year(F.col("date")).alias("year"),
                    is_weekday(F.col("date")).alias("week_day"),
                    F.coalesce("_h", F.lit(0)).cast("int").alias("holiday")))


def fact_rows(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices with their product's price and margin and exact sale measures."""
    p = products.select("product_id", "unit_price", "gross_margin_percentage")
    j = invoices.join(p, "product_id", "left")
    m = sale_measures(F.col("quantity"), F.col("unit_price"), F.col("gross_margin_percentage"))
    return j.select("invoice_id", "branch_id", "customer_id", "product_id",
                    date_key(F.col("date")).alias("date_id"), "quantity",
                    m["tax"].alias("tax"), m["total"].alias("total"), "time", "payment",
                    "unit_price", "gross_margin_percentage", m["cogs"].alias("cogs"),
                    m["gross_income"].alias("gross_income"), "rating")


def fact_violations(invoices: DataFrame, branches: DataFrame, customers: DataFrame,
                    products: DataFrame, start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END, by: list[str] | None = None) -> DataFrame:
    """Violation counts per check (date, branch, customer, product), overall or per `by` group."""
    inv = invoices.select(*(by or []), "invoice_id", "date", "branch_id", "customer_id", "product_id")
    tagged = (inv
              .join(branches.select("branch_id").distinct().withColumn("_b", F.lit(1)), "branch_id", "left")
              .join(customers.select("customer_id").distinct().withColumn("_c", F.lit(1)), "customer_id", "left")
              .join(products.select("product_id").distinct().withColumn("_p", F.lit(1)), "product_id", "left"))
    grouped = tagged.groupBy(*by) if by else tagged
    return grouped.agg(
        F.count(F.when(F.col("date").isNotNull() & ~F.col("date").between(F.lit(start), F.lit(end)), 1)).alias("date"),
        F.count(F.when(F.col("branch_id").isNotNull() & F.col("_b").isNull(), 1)).alias("branch"),
        F.count(F.when(F.col("customer_id").isNotNull() & F.col("_c").isNull(), 1)).alias("customer"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_p").isNull(), 1)).alias("product"))


def describe_violations(row) -> str | None:
    """Error text for a `fact_violations` row, or None when clean."""
    parts = []
    if row["date"]:
        parts.append(f"{row['date']} invoice dates outside the calendar")
    for k in ("branch", "customer", "product"):
        if row[k]:
            parts.append(f"{row[k]} invoices with unknown {k}_id")
    return ("foreign key violation: " + "; ".join(parts)) if parts else None


DIM_CUSTOMER_SQL = """
SELECT s.customer_id, s.customer_type, s.gender,
  CASE WHEN l.q < 50 THEN 'new' WHEN l.q BETWEEN 51 AND 100 THEN 'constant' ELSE 'gold' END AS customer_category,
  s.effective_from, s.effective_to
FROM shoppers s LEFT JOIN (SELECT customer_id, sum(quantity) AS q FROM invoices GROUP BY 1) l USING (customer_id)
"""

CUSTOMER_TIER_CONTIGUOUS_SQL = """
SELECT s.customer_id, s.customer_type, s.gender,
  CASE WHEN l.q IS NULL OR l.q < 50 THEN 'new' WHEN l.q <= 100 THEN 'constant' ELSE 'gold' END AS customer_category,
  s.effective_from, s.effective_to
FROM shoppers s LEFT JOIN (SELECT customer_id, sum(quantity) AS q FROM invoices GROUP BY 1) l USING (customer_id)
"""

DIM_BRANCH_SQL = "SELECT branch_id, branch_name, branch_city FROM branches"

DIM_PRODUCT_SQL = """
SELECT p.product_id, l.product_line_name, p.effective_from, p.effective_to
FROM products p LEFT JOIN product_lines l USING (product_line_id)
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id, CAST(d AS DATE) AS date, strftime(d, '%Y-%m-%d') AS ansi_date,
  CAST(isodow(d) AS INTEGER) AS day, CAST(week(d) AS INTEGER) AS week_number,
  CAST(month(d) AS INTEGER) AS month, CAST(isoyear(d) AS INTEGER) AS year,
  CAST(isodow(d) <= 5 AS INTEGER) AS week_day,
  CAST(CAST(d AS DATE) IN (SELECT holiday_date FROM holiday_dates) AS INTEGER) AS holiday
FROM range(DATE '2010-01-01', DATE '2030-01-02', INTERVAL 1 DAY) t(d)
"""

# Exact measures per invoice; prices and margins from the product table.
MEASURES_SQL = """
SELECT i.*, p.unit_price, p.gross_margin_percentage,
  CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) AS cogs,
  CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 0.05 AS DECIMAL(18,4)) AS tax,
  CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS total,
  CAST(CAST(CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS DECIMAL(38,4))
       * p.gross_margin_percentage * 0.01 AS DECIMAL(38,15)) AS gross_income
FROM invoices i LEFT JOIN products p USING (product_id)
"""

INVOICE_MEASURES_SQL = f"""
SELECT invoice_id, quantity, unit_price, gross_margin_percentage, cogs, tax, total, gross_income
FROM ({MEASURES_SQL}) m
"""

FACT_FULL_SQL = f"""
SELECT invoice_id, branch_id, customer_id, product_id, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id,
  quantity, tax, total, time, payment, unit_price, gross_margin_percentage, cogs, gross_income, rating
FROM ({MEASURES_SQL}) m
"""


def invoice_measures(invoices: DataFrame, products: DataFrame) -> DataFrame:
    return fact_rows(invoices, products).select(
        "invoice_id", "quantity", "unit_price", "gross_margin_percentage", "cogs", "tax", "total",
        "gross_income")
