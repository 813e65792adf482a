"""One StructType per table of the warehouse and of the raw feed."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
MARGIN = T.DecimalType(12, 9)
RATING = T.DecimalType(3, 1)
COGS = T.DecimalType(16, 2)
MONEY = T.DecimalType(18, 4)
INCOME = T.DecimalType(38, 15)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw feed as delivered: every field text, plus ingestion metadata.
FEED_TEXT_COLUMNS = (
    "invoice_id", "branch", "city", "customer_type", "gender", "product_line",
    "unit_price", "quantity", "date", "time", "payment",
    "gross_margin_percentage", "rating",
)
FEED_COLUMNS = FEED_TEXT_COLUMNS + ("source_file", "received_at")
RAW_FEED = _struct(*[(c, T.StringType()) for c in FEED_TEXT_COLUMNS + ("source_file",)],
                   ("received_at", T.TimestampType()))

TYPED_FEED = _struct(
    ("invoice_id", T.StringType()), ("branch", T.StringType()), ("city", T.StringType()),
    ("customer_type", T.StringType()), ("gender", T.StringType()),
    ("product_line", T.StringType()), ("unit_price", PRICE), ("quantity", T.IntegerType()),
    ("date", T.DateType()), ("time", T.StringType()), ("payment", T.StringType()),
    ("gross_margin_percentage", MARGIN), ("rating", RATING),
    ("source_file", T.StringType()), ("received_at", T.TimestampType()),
    ("problem", T.StringType()),
)

BRANCH = _struct(("branch_id", T.LongType()), ("branch_name", T.StringType()),
                 ("branch_city", T.StringType()))
PRODUCT_LINE = _struct(("product_line_id", T.LongType()), ("product_line_name", T.StringType()))
PRODUCT = _struct(("product_id", T.LongType()), ("product_line_id", T.LongType()),
                  ("unit_price", PRICE), ("gross_margin_percentage", MARGIN),
                  ("effective_from", T.DateType()), ("effective_to", T.DateType()))
CUSTOMER = _struct(("customer_id", T.LongType()), ("customer_type", T.StringType()),
                   ("gender", T.StringType()), ("effective_from", T.DateType()),
                   ("effective_to", T.DateType()))
INVOICE = _struct(("invoice_id", T.StringType()), ("branch_id", T.LongType()),
                  ("customer_id", T.LongType()), ("product_id", T.LongType()),
                  ("quantity", T.IntegerType()), ("date", T.DateType()),
                  ("time", T.StringType()), ("payment", T.StringType()), ("rating", RATING))
# Place of each customer among those of the same type and gender.
CUSTOMER_SLOT = _struct(("customer_type", T.StringType()), ("gender", T.StringType()),
                        ("customer_id", T.LongType()), ("slot", T.LongType()))
CUSTOMER_QUANTITY = _struct(("customer_id", T.LongType()), ("lifetime_quantity", T.LongType()))
# Feed lines as they came, with what is wrong with them.
HELD_LINE = T.StructType(list(RAW_FEED.fields) + [T.StructField("reason", T.StringType(), True)])
# What each delivered file brought, and the arrival that each invoice's values come from.
FEED_FILE = _struct(("source_file", T.StringType()), ("lines", T.LongType()), ("rejected", T.LongType()),
                    ("added", T.LongType()), ("resent", T.LongType()))
INVOICE_ARRIVAL = _struct(("invoice_id", T.StringType()), ("received_at", T.TimestampType()), ("source_file", T.StringType()))

DIM_CUSTOMER = _struct(("customer_id", T.LongType()), ("customer_type", T.StringType()),
                       ("gender", T.StringType()), ("customer_category", T.StringType()),
                       ("effective_from", T.DateType()), ("effective_to", T.DateType()))
DIM_BRANCH = BRANCH
DIM_PRODUCT = _struct(("product_id", T.LongType()), ("product_line_name", T.StringType()),
                      ("effective_from", T.DateType()), ("effective_to", T.DateType()))
DIM_DATE = _struct(("id", T.IntegerType()), ("date", T.DateType()), ("ansi_date", T.StringType()),
                   ("day", T.IntegerType()), ("week_number", T.IntegerType()),
                   ("month", T.IntegerType()), ("year", T.IntegerType()),
                   ("week_day", T.IntegerType()), ("holiday", T.IntegerType()))

FACT_INVOICE = _struct(
    ("invoice_id", T.StringType()), ("branch_id", T.LongType()), ("customer_id", T.LongType()),
    ("product_id", T.LongType()), ("date_id", T.IntegerType()), ("quantity", T.IntegerType()),
    ("tax", MONEY), ("total", MONEY), ("time", T.StringType()), ("payment", T.StringType()),
    ("unit_price", PRICE), ("gross_margin_percentage", MARGIN), ("cogs", COGS),
    ("gross_income", INCOME), ("rating", RATING),
)

MART_SALES = _struct(
    ("invoice_id", T.StringType()), ("branch_name", T.StringType()),
    ("branch_city", T.StringType()), ("customer_type", T.StringType()),
    ("customer_gender", T.StringType()), ("customer_category", T.StringType()),
    ("product_line_name", T.StringType()), ("date", T.DateType()), ("day", T.IntegerType()),
    ("week_number", T.IntegerType()), ("month", T.IntegerType()), ("year", T.IntegerType()),
    ("week_day", T.IntegerType()), ("holiday", T.IntegerType()), ("quantity", T.IntegerType()),
    ("tax", MONEY), ("total", MONEY), ("time", T.StringType()), ("payment", T.StringType()),
    ("unit_price", PRICE), ("gross_margin_percentage", MARGIN), ("cogs", COGS),
    ("gross_income", INCOME), ("rating", RATING),
)

LOAD_AUDIT = _struct(("load_date", T.DateType()), ("start_date_nds", T.DateType()),
                     ("end_date_nds", T.DateType()), ("status", T.StringType()))
LOAD_ERRORS = _struct(("load_date", T.DateType()), ("job", T.StringType()),
                      ("message", T.StringType()))
HOLIDAY = _struct(("holiday_date", T.DateType()), ("label", T.StringType()))
CUSTOMER_CHANGE = _struct(("customer_id", T.LongType()), ("customer_type", T.StringType()),
                          ("gender", T.StringType()), ("changed_on", T.DateType()),
                          ("recorded_at", T.TimestampType()))
CUSTOMER_HISTORY = _struct(("version_id", T.LongType()), ("customer_id", T.LongType()),
                           ("customer_type", T.StringType()), ("gender", T.StringType()),
                           ("effective_from", T.DateType()), ("effective_to", T.DateType()))


def conform(df, schema: T.StructType):
    """Select the schema's columns in order, cast to its types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
