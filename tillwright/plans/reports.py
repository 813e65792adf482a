"""Sales analytics over the normalised layer.

"Sales" are invoices dated inside the calendar, left-joined to their product
so an invoice without a product keeps its row with NULL measures, which sums
ignore.  Every report aggregates with map-side partial aggregation first; the
few windows run over already-aggregated rows or are bounded per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.calendar import iso_week, iso_year, month_text
from tillwright.functions.measures import sale_measures, sale_total
from tillwright.plans.star import dim_customer, lifetime_quantity
from tillwright.settings import CALENDAR_END, CALENDAR_START


def sales(invoices: DataFrame, products: DataFrame, lo: dt.date = CALENDAR_START,
          hi: dt.date = CALENDAR_END) -> DataFrame:
    inv = invoices.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    p = products.select("product_id", "unit_price", "gross_margin_percentage")
    j = inv.join(p, "product_id", "left")
    m = sale_measures(F.col("quantity"), F.col("unit_price"), F.col("gross_margin_percentage"))
    return j.withColumns({"cogs": m["cogs"], "total": m["total"], "gross_income": m["gross_income"]})


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def branch_revenue_share(invoices, products, branches):
    per = sales(invoices, products).groupBy("branch_id").agg(F.sum("total").alias("revenue"))
    everything = Window.partitionBy()
    ranked = (per.withColumn("share", F.col("revenue").cast("double")
                             / F.sum(F.col("revenue").cast("double")).over(everything))
              .withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).cast("int")))
    return (ranked.join(branches.select("branch_id", "branch_name", "branch_city"), "branch_id", "left")
            .select("branch_id", "branch_name", "branch_city", "revenue", "share", "rank"))


def running_revenue_by_branch(invoices, products):
    daily = sales(invoices, products).groupBy("branch_id", "date").agg(F.sum("total").alias("revenue"))
    w = Window.partitionBy("branch_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("branch_id", "date", "revenue",
                        F.sum("revenue").over(w).cast("decimal(38,4)").alias("cumulative_revenue"))


def _with_city(df, branches):
    return df.join(branches.select("branch_id", "branch_city"), "branch_id", "left")


def month_over_month_growth(invoices, products, branches):
    s = _with_city(sales(invoices, products), branches)
    per = (s.groupBy("branch_city", F.trunc("date", "month").alias("_m"))
           .agg(F.sum("total").alias("revenue")))
    prev = per.select(F.col("branch_city").alias("_pc"), F.add_months("_m", 1).alias("_pm"),
                      F.col("revenue").alias("prev_revenue"))
    j = per.join(prev, [F.col("branch_city").eqNullSafe(F.col("_pc")), F.col("_m") == F.col("_pm")], "left")
    return j.select("branch_city", F.date_format("_m", "yyyy-MM").alias("month"), "revenue", "prev_revenue",
                    _ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"))


def quantity_histogram(invoices):
    per = invoices.groupBy("quantity").agg(F.count(F.lit(1)).alias("invoices"))
    return per.withColumn("share", F.col("invoices") / F.sum("invoices").over(Window.partitionBy()))


def _with_line(df, products, product_lines):
    lines = products.select("product_id", "product_line_id").join(product_lines, "product_line_id", "left")
    return df.join(lines.select("product_id", "product_line_name"), "product_id", "left")


def gross_margin_by_line_month(invoices, products, product_lines):
    """Sums per product come before the line names, so a hot product meets one join only, which Spark can split."""
    per_product = (sales(invoices, products).groupBy("product_id", month_text(F.col("date")).alias("month"))
                   .agg(F.sum("cogs").alias("cogs"), F.sum("total").alias("revenue"),
                        F.sum("gross_income").alias("gross_income")))
    types = dict(per_product.dtypes)
    per = (_with_line(per_product, products, product_lines).groupBy("product_line_name", "month")
           .agg(*(F.sum(c).cast(types[c]).alias(c) for c in ("cogs", "revenue", "gross_income"))))
    return per.withColumn("income_ratio", _ratio(F.col("gross_income"), F.col("revenue")))


def active_customers_by_month(invoices):
    dated = invoices.where(F.col("date").isNotNull()).select("customer_id", month_text(F.col("date")).alias("month"))
    active = dated.groupBy("month").agg(F.count_distinct("customer_id").alias("active_customers"))
    first = (dated.groupBy("customer_id").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count(F.lit(1)).alias("new_customers")))
    return (active.join(first, "month", "left")
            .select("month", "active_customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers")))


def customer_cohort_retention(invoices, products):
    """Customers by the month of their first sale: how many bought in each later month, and for how much.

    Sales without a customer count as those of one unknown customer.  Both windows run over aggregated rows, of which a
    customer or a cohort has at most one for each month of the calendar.
    """
    monthly = (sales(invoices, products).groupBy("customer_id", F.trunc("date", "month").alias("_month"))
               .agg(F.sum("total").alias("_revenue")))
    cohorts = monthly.withColumn("_first", F.min("_month").over(Window.partitionBy("customer_id")))
    since = F.months_between("_month", "_first").cast("int")
    per = (cohorts.groupBy(month_text(F.col("_first")).alias("cohort"), since.alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").cast("decimal(28,4)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return per.withColumn("cohort_customers", size).select(
        "cohort", "months_since", "cohort_customers", "active_customers",
        _ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention"), "revenue")


def hot_product_share(invoices, threshold: float = 0.01):
    per = invoices.groupBy("product_id").agg(F.count(F.lit(1)).alias("invoices"))
    total = invoices.agg(F.count(F.lit(1)).alias("_n"))
    return (per.crossJoin(F.broadcast(total))
            .where(F.col("invoices") >= F.col("_n") * threshold)
            .select("product_id", "invoices", (F.col("invoices") / F.col("_n")).alias("share")))


def branch_daily_ratings(invoices):
    return (invoices.where(F.col("date").isNotNull()).groupBy("branch_id", "date")
            .agg(F.count("rating").alias("rated"), F.avg(F.col("rating").cast("double")).alias("avg_rating")))


def daily_sales_by_branch(invoices, products):
    return (sales(invoices, products).groupBy("date", "branch_id")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("total").alias("revenue")))


def monthly_sales_by_city(invoices, products, branches):
    s = _with_city(sales(invoices, products), branches)
    return (s.groupBy(month_text(F.col("date")).alias("month"), "branch_city")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"),
                 F.sum("gross_income").alias("gross_income")))


def weekly_sales_iso(invoices, products):
    s = sales(invoices, products)
    return (s.groupBy(iso_year(F.col("date")).alias("iso_year"), iso_week(F.col("date")).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("total").alias("revenue")))


def holiday_vs_workday_sales(invoices, products, holiday_dates):
    listed = holiday_dates.select(F.col("holiday_date").alias("date")).distinct().withColumn("_h", F.lit(True))
    s = sales(invoices, products).join(listed, "date", "left")
    cls = (F.when(F.col("_h"), "holiday").when(F.weekday("date") < 5, "workday").otherwise("weekend"))
    per = (s.groupBy(F.year("date").cast("int").alias("year"), cls.alias("day_class"))
           .agg(F.count_distinct("date").alias("days"), F.count(F.lit(1)).alias("invoices"),
                F.sum("total").alias("revenue")))
    return per.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def payment_mix_by_city_month(invoices, products, branches):
    s = _with_city(sales(invoices, products), branches)
    per = (s.groupBy("branch_city", month_text(F.col("date")).alias("month"), "payment")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")))
    w = Window.partitionBy("branch_city", "month")
    return per.withColumn("share", F.col("invoices") / F.sum("invoices").over(w))


def rating_by_product_line(invoices, products, product_lines):
    s = _with_line(invoices, products, product_lines)
    return (s.groupBy("product_line_name")
            .agg(F.count("rating").alias("rated"),
                 F.count(F.when(F.col("rating").isNull(), 1)).alias("unrated"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))


def top_products_by_revenue(invoices, products, product_lines, k: int = 10):
    per_product = (sales(invoices, products).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("invoices"), F.sum("quantity").cast("bigint").alias("quantity"),
                        F.sum("total").alias("revenue")))
    per = _with_line(per_product, products, product_lines)
    w = Window.partitionBy("product_line_name").orderBy(F.desc_nulls_last("revenue"), "product_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("product_line_name", "rank", "product_id", "invoices", "quantity", "revenue"))


def top_customers_by_quantity(invoices, shoppers, k: int = 10):
    """Top customers per tier; the rank filter lets Spark keep only k rows per
    task before the shuffle, so a tier never gathers all its customers in one task."""
    ltv = lifetime_quantity(invoices)
    cust = (dim_customer(shoppers, invoices).join(ltv, "customer_id", "left")
            .withColumn("lifetime_quantity", F.coalesce("lifetime_quantity", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("customer_category").orderBy(F.desc("lifetime_quantity"), "customer_id")
    return (cust.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("customer_category", "rank", "customer_id", "customer_type", "gender", "lifetime_quantity"))


def tier_distribution(invoices, shoppers, products):
    cust = dim_customer(shoppers, invoices).select("customer_id", "customer_category")
    p = products.select("product_id", "unit_price")
    inv = (invoices.select("customer_id", "product_id", "quantity").join(p, "product_id", "left")
           .withColumn("total", sale_total(F.col("quantity"), F.col("unit_price"))))
    per_cust = inv.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_inv"), F.sum("total").alias("_rev"))
    j = cust.join(per_cust, "customer_id", "left")
    per = (j.groupBy("customer_category")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.coalesce(F.sum("_inv"), F.lit(0)).cast("bigint").alias("invoices"),
                F.sum("_rev").cast("decimal(28,4)").alias("revenue")))
    return (per.withColumn("customer_share", F.col("customers") / F.sum("customers").over(Window.partitionBy()))
            .select("customer_category", "customers", "customer_share", "invoices", "revenue"))


def customer_ltv(invoices, products, shoppers):
    """Lifetime quantity and spend per customer with a dense rank inside its type.

    The rank is computed over the distinct (type, quantity) values, then
    joined back, so no task has to sort every customer of a type.
    """
    p = products.select("product_id", "unit_price")
    inv = invoices.select("customer_id", "product_id", "quantity").join(p, "product_id", "left")
    total = sale_total(F.col("quantity"), F.col("unit_price"))
    per = (inv.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("quantity").cast("bigint").alias("ltv_quantity"),
                F.sum(total).cast("decimal(38,4)").alias("ltv_total")))
    typed = per.join(shoppers.select("customer_id", "customer_type"), "customer_id", "left")
    levels = typed.select(F.col("customer_type").alias("_t"), F.col("ltv_quantity").alias("_q")).distinct()
    w = Window.partitionBy("_t").orderBy(F.desc_nulls_last("_q"))
    levels = levels.withColumn("rank_in_type", F.dense_rank().over(w).cast("int"))
    j = typed.join(levels, [F.col("customer_type").eqNullSafe(F.col("_t")),
                            F.col("ltv_quantity").eqNullSafe(F.col("_q"))], "left")
    return j.select("customer_id", "customer_type", "invoices", "ltv_quantity", "ltv_total", "rank_in_type")


# ----------------------------------------------------------------------------
# DuckDB twins.  `SALES_SQL` mirrors `sales()`.

SALES_SQL = """
SELECT i.*, p.unit_price, p.gross_margin_percentage,
  CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) AS cogs,
  CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS total,
  CAST(CAST(CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS DECIMAL(38,4))
       * p.gross_margin_percentage * 0.01 AS DECIMAL(38,15)) AS gross_income
FROM invoices i LEFT JOIN products p USING (product_id)
WHERE i.date BETWEEN DATE '2010-01-01' AND DATE '2030-01-01'
"""

_REV = "CAST(sum(CAST(total AS DECIMAL(38,4))) AS DECIMAL(28,4))"
_INC = "CAST(sum(gross_income) AS DECIMAL(38,15))"

BRANCH_REVENUE_SHARE_SQL = f"""
WITH per AS (SELECT branch_id, {_REV} AS revenue FROM ({SALES_SQL}) s GROUP BY branch_id)
SELECT per.branch_id, b.branch_name, b.branch_city, revenue,
  CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM per LEFT JOIN branches b USING (branch_id)
"""

RUNNING_REVENUE_BY_BRANCH_SQL = f"""
WITH d AS (SELECT branch_id, date, {_REV} AS revenue FROM ({SALES_SQL}) s GROUP BY ALL)
SELECT branch_id, date, revenue,
  CAST(sum(CAST(revenue AS DECIMAL(38,4))) OVER (PARTITION BY branch_id ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative_revenue
FROM d
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH per AS (SELECT b.branch_city, date_trunc('month', s.date) AS m, {_REV} AS revenue
             FROM ({SALES_SQL}) s LEFT JOIN branches b USING (branch_id) GROUP BY ALL)
SELECT a.branch_city, strftime(a.m, '%Y-%m') AS month, a.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue <> 0 THEN CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM per a LEFT JOIN per p ON a.branch_city IS NOT DISTINCT FROM p.branch_city AND p.m + INTERVAL 1 MONTH = a.m
"""

QUANTITY_HISTOGRAM_SQL = """
SELECT quantity, count(*) AS invoices, count(*) / sum(count(*)) OVER () AS share FROM invoices GROUP BY quantity
"""

_LINE_JOIN = ("LEFT JOIN (SELECT p.product_id, l.product_line_name FROM products p "
              "LEFT JOIN product_lines l USING (product_line_id)) pl USING (product_id)")

GROSS_MARGIN_BY_LINE_MONTH_SQL = f"""
SELECT product_line_name, strftime(date, '%Y-%m') AS month,
  CAST(sum(CAST(cogs AS DECIMAL(38,2))) AS DECIMAL(26,2)) AS cogs, {_REV} AS revenue, {_INC} AS gross_income,
  CASE WHEN sum(total) <> 0 THEN CAST(sum(gross_income) AS DOUBLE) / CAST(sum(total) AS DOUBLE) END AS income_ratio
FROM ({SALES_SQL}) s {_LINE_JOIN}
GROUP BY ALL
"""

ACTIVE_CUSTOMERS_BY_MONTH_SQL = """
WITH d AS (SELECT customer_id, strftime(date, '%Y-%m') AS month FROM invoices WHERE date IS NOT NULL),
f AS (SELECT month, count(*) AS n FROM (SELECT customer_id, min(month) AS month FROM d GROUP BY 1) GROUP BY 1)
SELECT month, count(DISTINCT customer_id) AS active_customers, coalesce(any_value(f.n), 0) AS new_customers
FROM d LEFT JOIN f USING (month) GROUP BY month
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT coalesce(customer_id, -1) AS customer, date_trunc('month', date) AS month, total FROM ({SALES_SQL}) x),
f AS (SELECT customer, min(month) AS first FROM s GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_customers FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, datediff('month', first, month) AS months_since, cohort_customers,
  count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / cohort_customers AS retention, {_REV} AS revenue
FROM s JOIN f USING (customer) JOIN n USING (first) GROUP BY first, month, cohort_customers
"""

HOT_PRODUCT_SHARE_SQL = """
SELECT product_id, count(*) AS invoices, count(*) / (SELECT count(*) FROM invoices) AS share
FROM invoices GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoices)
"""

BRANCH_DAILY_RATINGS_SQL = """
SELECT branch_id, date, count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM invoices WHERE date IS NOT NULL GROUP BY ALL
"""

DAILY_SALES_BY_BRANCH_SQL = f"""
SELECT date, branch_id, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS quantity, {_REV} AS revenue
FROM ({SALES_SQL}) s GROUP BY ALL
"""

MONTHLY_SALES_BY_CITY_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, b.branch_city, count(*) AS invoices, {_REV} AS revenue, {_INC} AS gross_income
FROM ({SALES_SQL}) s LEFT JOIN branches b USING (branch_id) GROUP BY ALL
"""

WEEKLY_SALES_ISO_SQL = f"""
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week, count(*) AS invoices,
  count(DISTINCT customer_id) AS customers, {_REV} AS revenue
FROM ({SALES_SQL}) s GROUP BY ALL
"""

HOLIDAY_VS_WORKDAY_SALES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year,
  CASE WHEN date IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
       WHEN isodow(date) <= 5 THEN 'workday' ELSE 'weekend' END AS day_class,
  count(DISTINCT date) AS days, count(*) AS invoices, {_REV} AS revenue,
  CAST({_REV} AS DOUBLE) / count(DISTINCT date) AS revenue_per_day
FROM ({SALES_SQL}) s GROUP BY ALL
"""

PAYMENT_MIX_BY_CITY_MONTH_SQL = f"""
WITH per AS (SELECT b.branch_city, strftime(date, '%Y-%m') AS month, payment, count(*) AS invoices,
             {_REV} AS revenue FROM ({SALES_SQL}) s LEFT JOIN branches b USING (branch_id) GROUP BY ALL)
SELECT *, invoices / sum(invoices) OVER (PARTITION BY branch_city, month) AS share FROM per
"""

RATING_BY_PRODUCT_LINE_SQL = f"""
SELECT product_line_name, count(rating) AS rated, count(*) FILTER (WHERE rating IS NULL) AS unrated,
  avg(CAST(rating AS DOUBLE)) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM invoices i {_LINE_JOIN} GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH per AS (SELECT product_line_name, product_id, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS quantity,
             {_REV} AS revenue FROM ({SALES_SQL}) s {_LINE_JOIN} GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_line_name ORDER BY revenue DESC NULLS LAST, product_id)
                     AS INTEGER) AS rank FROM per)
SELECT product_line_name, rank, product_id, invoices, quantity, revenue FROM r WHERE rank <= 10
"""

_DIM_CUSTOMER_LTV_SQL = """
SELECT s.customer_id, s.customer_type, s.gender, CAST(coalesce(l.q, 0) AS BIGINT) AS lifetime_quantity,
  CASE WHEN l.q < 50 THEN 'new' WHEN l.q BETWEEN 51 AND 100 THEN 'constant' ELSE 'gold' END AS customer_category
FROM shoppers s LEFT JOIN (SELECT customer_id, sum(quantity) AS q FROM invoices GROUP BY 1) l USING (customer_id)
"""

TOP_CUSTOMERS_BY_QUANTITY_SQL = f"""
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_category ORDER BY lifetime_quantity DESC,
                 customer_id) AS INTEGER) AS rank FROM ({_DIM_CUSTOMER_LTV_SQL}) c)
SELECT customer_category, rank, customer_id, customer_type, gender, lifetime_quantity FROM r WHERE rank <= 10
"""

TIER_DISTRIBUTION_SQL = f"""
WITH c AS ({_DIM_CUSTOMER_LTV_SQL}),
i AS (SELECT i.customer_id, CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS total
      FROM invoices i LEFT JOIN products p USING (product_id)),
per AS (SELECT customer_id, count(*) AS n, sum(CAST(total AS DECIMAL(38,4))) AS rev FROM i GROUP BY 1)
SELECT customer_category, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS invoices, CAST(sum(rev) AS DECIMAL(28,4)) AS revenue
FROM c LEFT JOIN per USING (customer_id) GROUP BY customer_category
"""

CUSTOMER_LTV_SQL = """
WITH i AS (SELECT i.customer_id, i.quantity,
                  CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05 AS DECIMAL(18,4)) AS total
           FROM invoices i LEFT JOIN products p USING (product_id)),
per AS (SELECT customer_id, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS ltv_quantity,
        CAST(sum(CAST(total AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS ltv_total FROM i GROUP BY 1)
SELECT per.customer_id, s.customer_type, invoices, ltv_quantity, ltv_total,
  CAST(dense_rank() OVER (PARTITION BY s.customer_type ORDER BY ltv_quantity DESC NULLS LAST) AS INTEGER) AS rank_in_type
FROM per LEFT JOIN shoppers s USING (customer_id)
"""


def hourly_sales_profile(invoices, products):
    """Invoices and revenue per ISO weekday and hour of day, for staffing dashboards."""
    s = sales(invoices, products).where(F.col("time").isNotNull())
    return (s.groupBy((F.weekday("date") + 1).cast("int").alias("day"),
                      F.substring("time", 1, 2).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")))


HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(isodow(date) AS INTEGER) AS day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS invoices,
  {_REV} AS revenue
FROM ({SALES_SQL}) s WHERE time IS NOT NULL GROUP BY ALL
"""
