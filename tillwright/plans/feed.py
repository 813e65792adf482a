"""Raw invoice feed: typing, validation and feed-side data-quality reports.

Each line is typed field by field and given the first check it fails, in the
order pattern, not_null, type, allowed, range (NULL when valid).  Lines are
never dropped here; loads decide what to do with failing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.parsing import (
    parse_decimal, parse_int, parse_mdy_date, parse_rounded, parse_time_of_day, present, text_or_null, utc_date,
)
from tillwright.schemas import FEED_COLUMNS, TYPED_FEED
from tillwright.settings import CUSTOMER_TYPES, GENDERS, INVOICE_ID_PATTERN, PAYMENTS, STATUS_OK

_REQUIRED = ("branch", "city", "customer_type", "gender", "product_line", "unit_price",
             "quantity", "gross_margin_percentage")


def type_feed(raw: DataFrame) -> DataFrame:
    """One typed row per raw line, with `problem` (NULL when the line is valid).

    Fields are parsed once; the checks then read the typed values and presence
    flags instead of parsing again.  The parsed fields pass through `inline`,
    because a filter on `problem` would otherwise be pushed below the parsing,
    and then parse every field anew for each check that mentions it.
    """
    c = F.col
    parsers = {
        "unit_price": parse_decimal(c("unit_price"), 10, 2),
        "quantity": parse_int(c("quantity")),
        "date": parse_mdy_date(c("date")),
        "time": parse_time_of_day(c("time")),
        "gross_margin_percentage": parse_decimal(c("gross_margin_percentage"), 12, 9),
        "rating": parse_rounded(c("rating"), 3, 1),
    }
    extra = [n for n in raw.columns if n not in FEED_COLUMNS]
    first = [c("invoice_id"), c("source_file"), c("received_at"), *[c(n) for n in extra]]
    for name in ("branch", "city", "customer_type", "gender", "product_line", "payment"):
        first.append(text_or_null(c(name)).alias(name))
    for name, parse in parsers.items():
        first.append(parse.alias(name))
        first.append(present(c(name)).alias(f"_has_{name}"))
    typed = raw.select(F.inline(F.array(F.struct(*first))))

    bad_pattern = ~F.coalesce(c("invoice_id").rlike(INVOICE_ID_PATTERN), F.lit(False))
    bad_null = F.lit(False)
    for name in _REQUIRED:
        bad_null = bad_null | (~c(f"_has_{name}") if name in parsers else c(name).isNull())
    bad_type = F.lit(False)
    for name in parsers:
        bad_type = bad_type | (c(f"_has_{name}") & c(name).isNull())
    bad_allowed = ((c("payment").isNotNull() & ~c("payment").isin(*PAYMENTS))
                   | ~c("customer_type").isin(*CUSTOMER_TYPES) | ~c("gender").isin(*GENDERS))
    bad_range = c("rating") > 10
    problem = (F.when(bad_pattern, "pattern").when(bad_null, "not_null").when(bad_type, "type")
               .when(bad_allowed, "allowed").when(bad_range, "range"))
    return typed.select(*[c(f.name) for f in TYPED_FEED.fields if f.name != "problem"],
                        problem.alias("problem"), *[c(n) for n in extra])


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Exact re-deliveries (equal in all fifteen columns) collapse to one line."""
    return raw.dropDuplicates(list(FEED_COLUMNS))


def valid_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("problem").isNull())


def line_copies(raw: DataFrame) -> DataFrame:
    """Distinct raw lines with `_copies`, how often each was delivered.

    Exact copies collapse in the map-side partial aggregate, so even a very
    large group of copies never reaches one task whole.
    """
    return raw.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def feed_quality_report(raw: DataFrame) -> DataFrame:
    typed = type_feed(line_copies(raw)).withColumn("problem", F.coalesce("problem", F.lit(STATUS_OK)))
    return (typed.groupBy("problem")
            .agg(F.sum("_copies").alias("lines"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.count_distinct("invoice_id").alias("distinct_ids")))


def feed_file_volume(raw: DataFrame) -> DataFrame:
    typed = type_feed(line_copies(raw))
    ok = F.col("problem").isNull()
    return (typed.groupBy("source_file")
            .agg(F.sum("_copies").alias("lines"),
                 F.coalesce(F.sum(F.when(ok, F.col("_copies"))), F.lit(0)).alias("valid_lines"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("exact_copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min("date").alias("min_date"),
                 F.max("date").alias("max_date")))


def duplicate_invoice_ids(raw: DataFrame, invoices: DataFrame) -> DataFrame:
    per_id = (line_copies(raw).groupBy("invoice_id")
              .agg(F.count(F.lit(1)).alias("distinct_lines"), F.sum("_copies").alias("copies")))
    stored = invoices.select("invoice_id").distinct().withColumn("in_store", F.lit(True))
    return (per_id.join(stored, "invoice_id", "left")
            .withColumn("in_store", F.coalesce("in_store", F.lit(False)))
            .where((F.col("distinct_lines") >= 2) | F.col("in_store")))


def ok_watermark_date(load_log: DataFrame):
    """Greatest end date among loads whose status is exactly 'ok' (one-row column)."""
    return load_log.where(F.col("status") == STATUS_OK).agg(F.max("end_date_nds").alias("_hw"))


def late_arrival_report(raw: DataFrame, load_log: DataFrame, time_zone: str) -> DataFrame:
    typed = type_feed(raw).where(F.col("date").isNotNull())
    arrived = utc_date(F.col("received_at"), time_zone)
    lines = typed.select(
        F.date_format(arrived, "yyyy-MM").alias("arrival_month"),
        F.datediff(arrived, F.col("date")).alias("lag_days"), "date")
    hw = ok_watermark_date(load_log)
    return (lines.crossJoin(F.broadcast(hw))
            .groupBy("arrival_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("lag_days") > 7, 1)).alias("late_lines"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.count(F.when(F.col("date") <= F.col("_hw"), 1)).alias("behind_watermark")))


def feed_warehouse_reconcile(raw: DataFrame, invoices: DataFrame) -> DataFrame:
    feed = (valid_lines(type_feed(raw)).where(F.col("date").isNotNull())
            .select("invoice_id", "date").distinct())
    stored = invoices.where(F.col("date").isNotNull()).select("invoice_id", "date")
    stored_ids = stored.select("invoice_id", "date").distinct().withColumn("_s", F.lit(1))
    feed_side = (feed.join(stored_ids, ["invoice_id", "date"], "left")
                 .groupBy("date").agg(F.count(F.lit(1)).alias("feed_ids"),
                                      F.count("_s").alias("common_ids")))
    store_side = stored.groupBy("date").agg(F.count(F.lit(1)).alias("stored_ids"))
    return (feed_side.join(store_side, "date", "full")
            .select("date", F.coalesce("feed_ids", F.lit(0)).alias("feed_ids"),
                    F.coalesce("stored_ids", F.lit(0)).alias("stored_ids"),
                    F.coalesce("common_ids", F.lit(0)).alias("common_ids")))


def branch_city_conflicts(raw: DataFrame, branches: DataFrame) -> DataFrame:
    feed_pairs = (raw.where(present(F.col("branch")) & present(F.col("city")))
                  .select("branch", "city"))
    stored_pairs = branches.select(F.col("branch_name").alias("branch"), F.col("branch_city").alias("city"))
    cities = (feed_pairs.union(stored_pairs).distinct()
              .groupBy("branch")
              .agg(F.count(F.lit(1)).alias("cities"),
                   F.array_join(F.array_sort(F.collect_list("city")), " | ").alias("city_list"))
              .where(F.col("cities") >= 2))
    lines = raw.groupBy("branch").agg(F.count(F.lit(1)).alias("feed_lines"))
    return (cities.join(lines, "branch", "left")
            .select("branch", "cities", F.coalesce("feed_lines", F.lit(0)).alias("feed_lines"),
                    "city_list"))


def price_collision_report(products: DataFrame, raw: DataFrame) -> DataFrame:
    shared = (products.groupBy("unit_price")
              .agg(F.count(F.lit(1)).alias("products"),
                   F.count_distinct("product_line_id").alias("product_lines"))
              .where(F.col("products") >= 2))
    feed = (valid_lines(type_feed(raw)).groupBy("unit_price")
            .agg(F.count(F.lit(1)).alias("feed_lines")))
    return (shared.join(feed, "unit_price", "left")
            .select("unit_price", "products", "product_lines",
                    F.coalesce("feed_lines", F.lit(0)).alias("feed_lines")))


# DuckDB twin of the line typing, over a view `invoice_feed`.
TYPED_FEED_SQL = r"""
SELECT *,
  CASE
    WHEN invoice_id IS NULL OR NOT regexp_full_match(invoice_id, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN 'pattern'
    WHEN coalesce(branch, '') = '' OR coalesce(city, '') = '' OR coalesce(r_type, '') = ''
      OR coalesce(r_gender, '') = '' OR coalesce(r_line, '') = '' OR coalesce(r_price, '') = ''
      OR coalesce(r_qty, '') = '' OR coalesce(r_margin, '') = '' THEN 'not_null'
    WHEN (r_price IS NOT NULL AND r_price <> '' AND unit_price IS NULL)
      OR (r_qty IS NOT NULL AND r_qty <> '' AND quantity IS NULL)
      OR (r_date IS NOT NULL AND r_date <> '' AND date IS NULL)
      OR (r_time IS NOT NULL AND r_time <> '' AND time IS NULL)
      OR (r_margin IS NOT NULL AND r_margin <> '' AND gross_margin_percentage IS NULL)
      OR (r_rating IS NOT NULL AND r_rating <> '' AND rating IS NULL) THEN 'type'
    WHEN (coalesce(payment, '') <> '' AND payment NOT IN ('Cash', 'Credit card', 'Ewallet'))
      OR r_type NOT IN ('Member', 'Normal') OR r_gender NOT IN ('Male', 'Female') THEN 'allowed'
    WHEN rating > 10 THEN 'range'
  END AS problem
FROM (
  SELECT invoice_id,
    nullif(branch, '') AS branch, nullif(city, '') AS city,
    nullif(customer_type, '') AS customer_type, nullif(gender, '') AS gender,
    nullif(product_line, '') AS product_line,
    CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND length(regexp_extract(unit_price, '\.([0-9]*)', 1)) <= 2
         THEN TRY_CAST(unit_price AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN TRY_CAST(split_part(date, '/', 3) || '-' || lpad(split_part(date, '/', 1), 2, '0')
                       || '-' || lpad(split_part(date, '/', 2), 2, '0') AS DATE) END AS date,
    CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
          AND CAST(split_part(time, ':', 1) AS INTEGER) <= 23
          AND CAST(split_part(time, ':', 2) AS INTEGER) <= 59
          AND coalesce(TRY_CAST(nullif(split_part(time, ':', 3), '') AS INTEGER), 0) <= 59
         THEN lpad(split_part(time, ':', 1), 2, '0') || ':' || split_part(time, ':', 2) || ':'
              || coalesce(nullif(split_part(time, ':', 3), ''), '00') END AS time,
    nullif(payment, '') AS payment,
    CASE WHEN regexp_full_match(gross_margin_percentage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND length(regexp_extract(gross_margin_percentage, '\.([0-9]*)', 1)) <= 9
         THEN TRY_CAST(gross_margin_percentage AS DECIMAL(12,9)) END AS gross_margin_percentage,
    CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(rating AS DECIMAL(38,18)), 1) AS DECIMAL(3,1)) END AS rating,
    source_file, received_at,
    customer_type AS r_type, gender AS r_gender, product_line AS r_line, unit_price AS r_price,
    quantity AS r_qty, date AS r_date, time AS r_time, gross_margin_percentage AS r_margin,
    rating AS r_rating,
    ROW(f.invoice_id, f.branch, f.city, f.customer_type, f.gender, f.product_line, f.unit_price,
        f.quantity, f.date, f.time, f.payment, f.gross_margin_percentage, f.rating, f.source_file,
        f.received_at) AS raw_line
  FROM invoice_feed f
) t
"""

TYPED_COLUMNS_SQL = ("invoice_id, branch, city, customer_type, gender, product_line, unit_price, "
                     "quantity, date, time, payment, gross_margin_percentage, rating, source_file, "
                     "received_at, problem")

FEED_INGEST_SQL = f"SELECT {TYPED_COLUMNS_SQL} FROM ({TYPED_FEED_SQL}) typed"

_RAW_LINE_SQL = ("ROW(r.invoice_id, r.branch, r.city, r.customer_type, r.gender, r.product_line, "
                 "r.unit_price, r.quantity, r.date, r.time, r.payment, r.gross_margin_percentage, "
                 "r.rating, r.source_file, r.received_at)")

FEED_QUALITY_REPORT_SQL = f"""
SELECT coalesce(problem, 'ok') AS problem, count(*) AS lines,
       count(DISTINCT raw_line) AS distinct_lines, count(DISTINCT invoice_id) AS distinct_ids
FROM ({TYPED_FEED_SQL}) t
GROUP BY 1
"""

FEED_FILE_VOLUME_SQL = f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE problem IS NULL) AS valid_lines,
       count(*) - count(DISTINCT raw_line) AS exact_copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(date) AS min_date, max(date) AS max_date
FROM ({TYPED_FEED_SQL}) t
GROUP BY source_file
"""

DUPLICATE_INVOICE_IDS_SQL = f"""
SELECT r.invoice_id, count(DISTINCT {_RAW_LINE_SQL}) AS distinct_lines, count(*) AS copies,
       bool_or(s.invoice_id IS NOT NULL) AS in_store
FROM invoice_feed r LEFT JOIN (SELECT DISTINCT invoice_id FROM invoices) s USING (invoice_id)
GROUP BY r.invoice_id
HAVING count(DISTINCT {_RAW_LINE_SQL}) >= 2 OR bool_or(s.invoice_id IS NOT NULL)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH hw AS (SELECT max(end_date_nds) AS hw FROM load_log WHERE status = 'ok'),
l AS (SELECT strftime(CAST(received_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS arrival_month,
             CAST(received_at AT TIME ZONE 'UTC' AS DATE) - date AS lag_days, date
      FROM ({TYPED_FEED_SQL}) t WHERE date IS NOT NULL)
SELECT arrival_month, count(*) AS lines, count(*) FILTER (WHERE lag_days > 7) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE date <= (SELECT hw FROM hw)) AS behind_watermark
FROM l GROUP BY arrival_month
"""

FEED_WAREHOUSE_RECONCILE_SQL = f"""
WITH f AS (SELECT DISTINCT invoice_id, date FROM ({TYPED_FEED_SQL}) t
           WHERE problem IS NULL AND date IS NOT NULL),
s AS (SELECT invoice_id, date FROM invoices WHERE date IS NOT NULL),
fa AS (SELECT date, count(*) AS feed_ids,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.invoice_id = f.invoice_id
                                             AND s.date = f.date)) AS common_ids
       FROM f GROUP BY date),
sa AS (SELECT date, count(*) AS stored_ids FROM s GROUP BY date)
SELECT coalesce(fa.date, sa.date) AS date, coalesce(feed_ids, 0) AS feed_ids,
       coalesce(stored_ids, 0) AS stored_ids, coalesce(common_ids, 0) AS common_ids
FROM fa FULL JOIN sa ON fa.date = sa.date
"""

BRANCH_CITY_CONFLICTS_SQL = """
WITH p AS (SELECT branch, city FROM invoice_feed WHERE coalesce(branch, '') <> '' AND coalesce(city, '') <> ''
           UNION SELECT branch_name, branch_city FROM branches),
c AS (SELECT branch, count(*) AS cities, array_to_string(list_sort(list(city)), ' | ') AS city_list
      FROM p GROUP BY branch HAVING count(*) >= 2)
SELECT c.branch, c.cities, (SELECT count(*) FROM invoice_feed f WHERE f.branch = c.branch) AS feed_lines,
       c.city_list
FROM c
"""

PRICE_COLLISION_REPORT_SQL = f"""
WITH shared AS (SELECT unit_price, count(*) AS products, count(DISTINCT product_line_id) AS product_lines
                FROM products GROUP BY unit_price HAVING count(*) >= 2),
f AS (SELECT unit_price, count(*) AS feed_lines FROM ({TYPED_FEED_SQL}) t WHERE problem IS NULL
      GROUP BY unit_price)
SELECT s.unit_price, s.products, s.product_lines, coalesce(f.feed_lines, 0) AS feed_lines
FROM shared s LEFT JOIN f USING (unit_price)
"""
