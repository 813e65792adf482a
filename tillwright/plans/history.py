"""Customer history (type 2) and sales by the customer attributes in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.history import replay_changes, scd2_apply
from tillwright.operators.keys import dense_ids, max_id
from tillwright.plans.publication import Publication
from tillwright.plans.reports import SALES_SQL, sales
from tillwright.plans.warehouse import Warehouse

_TRACKED = ["customer_type", "gender"]


def customer_history(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    return scd2_apply(shoppers, changes, "customer_id", _TRACKED)


def merge_changes(wh: Warehouse, shoppers: DataFrame, changes: DataFrame, fresh: DataFrame) -> DataFrame:
    """Bring the stored customer history up to date after `fresh` changes, which `changes` includes with all earlier ones.

    The customers whom fresh changes concern are replayed from their first version, as a late change can revive one
    that meant nothing before.  Versions that start on the same day keep their ids, added ones continue above all stored
    ids, and versions of other customers are not touched.  Returns the versions that differ, before and after.
    """
    change = Publication(wh)
    concerned = fresh.select("customer_id").distinct()
    of_concerned = lambda df: df.join(concerned, "customer_id", "left_semi")
    start = ["customer_id", "effective_from"]
    values = [*_TRACKED, "effective_to"]
    new = replay_changes(of_concerned(shoppers), of_concerned(changes), "customer_id", _TRACKED).select(
        *start, F.struct(*values).alias("new"))
    stored = wh.read("nds.customer_history")
    old = of_concerned(stored).select(*start, "version_id", F.struct(*values).alias("old"))
    both = old.join(new, start, "full").where(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")).checkpoint()
    added = dense_ids(both.where("change = 'added'").drop("version_id"), start, "version_id", max_id(stored, "version_id"))
    differing = both.where("change <> 'added'").unionByName(added).checkpoint()
    change.upsert("nds.customer_history", differing.where("new is not null").select("version_id", *start, "new.*"),
                  removed=differing.where("new is null"))
    change.publish()
    return differing.select(*start, "version_id", "change", *(
        F.col(f"{side}.{name}").alias(f"{side}_{short}") for name, short in (
            ("customer_type", "type"), ("gender", "gender"), ("effective_to", "effective_to")) for side in ("old", "new")))


def sales_by_customer_type_as_of(invoices: DataFrame, products: DataFrame, shoppers: DataFrame,
                                 changes: DataFrame) -> DataFrame:
    """Revenue by the customer type valid on each invoice date.

    An equi-join on customer id with a date-range condition: each invoice
    meets at most one version, and versions per customer are few.
    """
    hist = replay_changes(shoppers, changes, "customer_id", _TRACKED).select(
        F.col("customer_id").alias("_cid"), F.col("customer_type").alias("_type"), "effective_from", "effective_to")
    s = sales(invoices, products)
    j = s.join(hist, (s["customer_id"] == hist["_cid"])
               & s["date"].between(hist["effective_from"], hist["effective_to"]), "left")
    return (j.groupBy(F.year("date").cast("int").alias("year"), F.col("_type").alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")))


CUSTOMER_HISTORY_SQL = """
WITH known AS (SELECT * FROM shopper_changes WHERE customer_id IN (SELECT customer_id FROM shoppers)),
latest AS (SELECT customer_id, changed_on AS effective_from,
                  max({'r': recorded_at, 't': customer_type, 'g': gender}) AS c FROM known GROUP BY ALL),
firsts AS (SELECT customer_id, min(effective_from) AS f FROM shoppers GROUP BY 1),
ch AS (SELECT l.customer_id, l.c.t AS customer_type, l.c.g AS gender, l.effective_from
       FROM latest l JOIN firsts USING (customer_id) WHERE l.effective_from >= firsts.f),
ev AS (SELECT customer_id, customer_type, gender, effective_from, effective_to AS e_end, 0 AS seq FROM shoppers
       UNION ALL SELECT customer_id, customer_type, gender, effective_from, NULL, 1 FROM ch),
marked AS (SELECT *, row_number() OVER w AS rn,
             (customer_type IS NOT DISTINCT FROM lag(customer_type) OVER w
              AND gender IS NOT DISTINCT FROM lag(gender) OVER w) AS same
           FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, seq)),
kept AS (SELECT * FROM marked WHERE NOT (rn > 1 AND same)),
h AS (SELECT customer_id, customer_type, gender, effective_from,
        coalesce(CAST(lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, seq)
                      - INTERVAL 1 DAY AS DATE),
                 CASE WHEN seq = 0 THEN e_end ELSE DATE '5999-12-31' END) AS effective_to FROM kept)
SELECT row_number() OVER (ORDER BY customer_id, effective_from) AS version_id, customer_id, customer_type, gender,
       effective_from, effective_to
FROM h WHERE effective_to >= effective_from
"""

CUSTOMER_HISTORY_MERGE_SQL = f"""
WITH old AS ({CUSTOMER_HISTORY_SQL.replace("FROM shopper_changes WHERE", "FROM shopper_changes WHERE recorded_at < TIMESTAMPTZ '2020-07-01 00:00:00+00' AND")}),
new AS ({CUSTOMER_HISTORY_SQL})
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, coalesce(o.effective_from, n.effective_from) AS effective_from,
  coalesce(o.version_id, (SELECT max(version_id) FROM old) + row_number() OVER (
    PARTITION BY o.version_id IS NULL ORDER BY n.customer_id, n.effective_from)) AS version_id,
  CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.customer_type AS old_type, n.customer_type AS new_type, o.gender AS old_gender, n.gender AS new_gender,
  o.effective_to AS old_effective_to, n.effective_to AS new_effective_to
FROM old o FULL JOIN new n ON o.customer_id = n.customer_id AND o.effective_from = n.effective_from
WHERE (o.customer_type, o.gender, o.effective_to, o.customer_id) IS DISTINCT FROM (n.customer_type, n.gender, n.effective_to, n.customer_id)
"""

SALES_BY_CUSTOMER_TYPE_AS_OF_SQL = f"""
SELECT CAST(year(s.date) AS INTEGER) AS year, h.customer_type, count(*) AS invoices,
  CAST(sum(CAST(s.total AS DECIMAL(38,4))) AS DECIMAL(28,4)) AS revenue
FROM ({SALES_SQL}) s
LEFT JOIN ({CUSTOMER_HISTORY_SQL}) h ON h.customer_id = s.customer_id
  AND s.date BETWEEN h.effective_from AND h.effective_to
GROUP BY ALL
"""
