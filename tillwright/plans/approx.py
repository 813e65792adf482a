"""Approximate analytics for large invoice volumes.

Each estimate comes with the guarantee its method gives: HyperLogLog++ for
distinct customers, Greenwald-Khanna rank error for quantiles, mergeable
Misra-Gries summaries for heavy hitters, and an inverse-probability sum over
a Bernoulli sample for revenue.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.calendar import month_text
from tillwright.functions.hashing import seeded_hash
from tillwright.functions.measures import sale_total
from tillwright.plans.reports import sales

HASH_RANGE = 1 << 32


def approx_active_customers_by_month(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month by HyperLogLog++ (relative standard deviation `rsd`)."""
    return (invoices.where(F.col("date").isNotNull())
            .groupBy(month_text(F.col("date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers")))


def approx_total_quantiles_by_line(invoices: DataFrame, products: DataFrame, product_lines: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of invoice totals per line; rank error at most count / accuracy."""
    p = products.select("product_id", "product_line_id", "unit_price")
    j = (invoices.select("product_id", "quantity").join(p, "product_id", "inner")
         .join(product_lines, "product_line_id", "left")
         .withColumn("total", sale_total(F.col("quantity"), F.col("unit_price"))))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (j.groupBy("product_line_name")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("product_line_name", "invoices", F.col("_q")[0].cast("decimal(18,4)").alias("median_total"),
                    F.col("_q")[1].cast("decimal(18,4)").alias("p90_total")))


def approx_top_products(invoices: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products holding at least `share` of invoices, with estimated counts.

    At most 1 / share products can hold that much, so twice as many are asked for; `tracked` items in the sketch keep
    the error of a count far below the threshold.
    """
    top = F.expr(f"approx_top_k(product_id, {int(2 / share)}, {tracked})")
    found = invoices.agg(top.alias("top"), F.count("*").alias("_n"))
    return found.select(F.explode("top").alias("t"), "_n").where(F.col("t.count") >= F.col("_n") * share).select(
        F.col("t.item").alias("product_id"), F.col("t.count").alias("est_invoices"))


def approx_revenue_by_city_month(invoices: DataFrame, products: DataFrame, branches: DataFrame,
                                 fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly revenue per city estimated from a Bernoulli sample of sales.

    A sale is kept when a seeded hash of its invoice id falls below
    `fraction`, independently of partitioning; the estimate is the kept sum
    divided by `fraction`.  Only kept sales are joined to products.  Groups
    come from a cheap pass over invoice dates and branches, so a group whose
    sales were all left out still reports 0.
    """
    cities = branches.select("branch_id", "branch_city")
    dated = sales(invoices, products.limit(0)).select("invoice_id", "branch_id", "date")
    groups = (dated.join(cities, "branch_id", "left")
              .select(month_text(F.col("date")).alias("month"), "branch_city").distinct())
    keep = seeded_hash("sample", F.col("invoice_id"), seed) < int(fraction * HASH_RANGE)
    kept = sales(invoices.where(keep), products).join(cities, "branch_id", "left")
    est = (kept.groupBy(month_text(F.col("date")).alias("month"), "branch_city")
           .agg((F.coalesce(F.sum(F.col("total").cast("double")), F.lit(0.0)) / fraction).alias("est_revenue")))
    return (groups.join(est, [groups["month"] == est["month"], groups["branch_city"].eqNullSafe(est["branch_city"])],
                        "left")
            .select(groups["month"], groups["branch_city"], F.coalesce(est["est_revenue"], F.lit(0.0)).alias("est_revenue")))
