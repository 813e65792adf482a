"""Hand-built rows with known answers: the four-invoice fixture, feed boundary
cases and load scenarios.  All names, places and ids here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.functions.tiers import customer_tier
from tillwright.plans import feed, loads, star
from tillwright.plans.warehouse import Warehouse
from tillwright.sources.feed import read_feed_csv

D = dt.date
GOLDEN_CSV = """Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Date,Time,Payment,Gross margin percentage,Rating
100-00-0001,A,Northport,Member,Female,Food,20.00,49,1/5/2019,13:08,Ewallet,10,9.1
100-00-0002,B,Southport,Member,Male,Sports,15.25,50,3/8/2019,9:05,Cash,10,10
100-00-0003,A,Northport,Normal,Female,Food,33.33,51,03/11/2019,20:59,Credit card,4.761904762,
100-00-0004,B,Southport,Normal,Male,Sports,0.01,101,12/30/2019,10:00,Cash,10,4.0
"""

HOLIDAYS = [D(2019, 1, 5), D(2019, 3, 8)]


def _shoppers(spark):
    rows = [(1, "Member", "Female"), (2, "Member", "Male"), (3, "Normal", "Female"), (4, "Normal", "Male")]
    return spark.createDataFrame([(i, t, g, D(2018, 1, 1), D(5999, 12, 31)) for i, t, g in rows], schemas.CUSTOMER)


def _holidays(spark):
    return spark.createDataFrame([(day, "holiday") for day in HOLIDAYS], schemas.HOLIDAY)


@pytest.fixture()
def golden_feed(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    with open(os.path.join(folder, "sales.csv"), "w") as f:
        f.write(GOLDEN_CSV)
    return read_feed_csv(spark, folder)


def _warehouse_from_feed(spark, raw):
    wh = Warehouse.fresh(spark, "golden")
    wh.overwrite("nds.customer", _shoppers(spark))
    wh.overwrite("nds.holiday", _holidays(spark))
    loads.load_entities(wh, raw)
    loads.load_invoices(wh, raw)
    return wh


def test_golden_fixture_reaches_the_mart_exactly(spark, golden_feed):
    wh = _warehouse_from_feed(spark, golden_feed)
    assert wh.read("nds.invoice").count() == 4, "every row loads, the first included"
    assert all(r["written"] for r in loads.dim_load(wh).collect())
    loads.write_calendar(wh)
    run = loads.fact_load(wh, "1", today=D(2020, 1, 15))
    assert (run.status, run.window_start, run.window_end, run.fact_rows) == ("ok", D(2019, 1, 5), D(2019, 12, 30), 4)
    got = {r["invoice_id"]: r for r in wh.read("data_mart.sales").collect()}
    expected = {
        "100-00-0001": ("new", 6, 1, 1, 2019, 0, 1, "13:08:00", "980.00", "49.0000", "1029.0000", "102.9"),
        "100-00-0002": ("gold", 5, 10, 3, 2019, 1, 1, "09:05:00", "762.50", "38.1250", "800.6250", "80.0625"),
        "100-00-0003": ("constant", 1, 11, 3, 2019, 1, 0, "20:59:00", "1699.83", "84.9915", "1784.8215",
                        "84.99150000169983"),
        "100-00-0004": ("gold", 1, 1, 12, 2020, 1, 0, "10:00:00", "1.01", "0.0505", "1.0605", "0.10605"),
    }
    assert set(got) == set(expected)
    for inv, exp in expected.items():
        r = got[inv]
        actual = (r["customer_category"], r["day"], r["week_number"], r["month"], r["year"], r["week_day"],
                  r["holiday"], r["time"], r["cogs"], r["tax"], r["total"], r["gross_income"])
        assert actual[:8] == exp[:8], inv
        assert [Decimal(x) for x in exp[8:]] == [Decimal(x) for x in actual[8:]], inv
    assert got["100-00-0003"]["rating"] is None
    audit = wh.read("meta.meta_dds_loads").collect()
    assert [(a["start_date_nds"], a["end_date_nds"], a["status"]) for a in audit] == [
        (D(2019, 1, 5), D(2019, 12, 30), "ok")]


def test_customer_tier_boundaries(spark):
    df = spark.createDataFrame([(49,), (50,), (51,), (100,), (101,), (None,)], "q long")
    default = [r[0] for r in df.select(customer_tier(F.col("q"))).collect()]
    contiguous = [r[0] for r in df.select(customer_tier(F.col("q"), contiguous=True)).collect()]
    assert default == ["new", "gold", "constant", "constant", "gold", "gold"]
    assert contiguous == ["new", "constant", "constant", "constant", "gold", "new"]


def test_calendar_iso_parts_and_size(spark):
    cal = star.dim_date(spark, _holidays(spark))
    assert cal.count() == 7306
    rows = {r["date"]: r for r in cal.where(F.col("date").isin(D(2010, 1, 1), D(2016, 1, 3), D(2019, 12, 30))).collect()}
    assert (rows[D(2010, 1, 1)]["year"], rows[D(2010, 1, 1)]["week_number"]) == (2009, 53)
    assert (rows[D(2016, 1, 3)]["year"], rows[D(2016, 1, 3)]["week_number"]) == (2015, 53)
    assert (rows[D(2019, 12, 30)]["year"], rows[D(2019, 12, 30)]["month"]) == (2020, 12)


def _raw_line(spark, **overrides):
    base = {"invoice_id": "123-45-6789", "branch": "A", "city": "Northport", "customer_type": "Member",
            "gender": "Female", "product_line": "Food", "unit_price": "20.00", "quantity": "3", "date": "1/5/2019",
            "time": "13:08", "payment": "Cash", "gross_margin_percentage": "10", "rating": "9.1",
            "source_file": "made_up.csv", "received_at": dt.datetime(2019, 1, 6, 1, 0, 0)}
    base.update(overrides)
    return spark.createDataFrame([tuple(base[c] for c in schemas.FEED_COLUMNS)], schemas.RAW_FEED)


@pytest.mark.parametrize("field,value,problem,typed", [
    ("invoice_id", "12-345-6789", "pattern", None),
    ("invoice_id", "123-45-6789\n", "pattern", None),
    ("invoice_id", "123-45-6789 ", "pattern", None),
    ("date", "2/30/2019", "type", None),
    ("date", "2019-01-05", "type", None),
    ("date", "01/05/2019", None, D(2019, 1, 5)),
    ("date", "", None, None),
    ("time", "24:00", "type", None),
    ("time", "9:05:30", None, "09:05:30"),
    ("payment", "cash", "allowed", None),
    ("payment", "", None, None),
    ("rating", "10.04", None, Decimal("10.0")),
    ("rating", "10.05", "range", None),
    ("rating", "-1", None, Decimal("-1.0")),
    ("rating", "100", "type", None),
    ("quantity", "0", None, 0),
    ("quantity", "-1", None, -1),
    ("quantity", "3.0", "type", None),
    ("quantity", "", "not_null", None),
    ("unit_price", "12.5", None, Decimal("12.50")),
    ("unit_price", "12.345", "type", None),
    ("unit_price", "n/a", "type", None),
    ("gender", "F", "allowed", None),
    ("customer_type", "", "not_null", None),
    ("branch", "AB", None, "AB"),
])
def test_feed_boundary_cases(spark, field, value, problem, typed):
    row = feed.type_feed(_raw_line(spark, **{field: value})).first()
    assert row["problem"] == problem
    if problem is None:
        assert row[field] == typed


# -- load scenarios over hand-built invoices ------------------------------------------------
def _scenario_warehouse(spark, invoices, grain="month"):
    wh = Warehouse.fresh(spark, "scenario", grain)
    wh.overwrite("nds.customer", _shoppers(spark))
    wh.overwrite("nds.holiday", _holidays(spark))
    wh.overwrite("nds.branch", spark.createDataFrame([(1, "A", "Northport"), (2, "B", "Southport")], schemas.BRANCH))
    wh.overwrite("nds.product_line", spark.createDataFrame([(1, "Food"), (2, "Sports")], schemas.PRODUCT_LINE))
    products = [(1, 1, Decimal("20.00"), Decimal("10"), D(2019, 1, 1), D(5999, 12, 31)),
                (2, 2, Decimal("15.25"), Decimal("10"), D(2019, 1, 1), D(5999, 12, 31))]
    wh.overwrite("nds.product", spark.createDataFrame(products, schemas.PRODUCT))
    wh.overwrite("nds.invoice", spark.createDataFrame(invoices, schemas.INVOICE))
    loads.dim_load(wh)
    loads.write_calendar(wh)
    return wh


def _inv(i, d, rating=Decimal("9.1"), product=1):
    return (f"100-00-000{i}", 1, 1, product, 5, d, "10:00:00", "Cash", rating)


ROWS = [_inv(1, D(2019, 1, 5)), _inv(2, D(2019, 3, 8)), _inv(3, D(2019, 3, 11)), _inv(4, D(2019, 12, 30))]
TODAY = D(2020, 2, 1)


def _audit(wh):
    return sorted((r["start_date_nds"], r["end_date_nds"], r["status"]) for r in wh.read("meta.meta_dds_loads").collect())


def test_incremental_after_full_and_idle_run(spark):
    wh = _scenario_warehouse(spark, ROWS[:2])
    loads.fact_load(wh, "1", today=TODAY)
    wh.append("nds.invoice", spark.createDataFrame(ROWS[2:], schemas.INVOICE))
    run = loads.fact_load(wh, today=TODAY)
    assert (run.window_start, run.window_end, run.status) == (D(2019, 3, 9), D(2019, 12, 30), "ok")
    assert wh.read("dds_fact.invoice").count() == 4 and wh.read("data_mart.sales").count() == 4
    idle = loads.fact_load(wh, today=TODAY)
    assert (idle.window_start, idle.window_end, idle.status, idle.fact_rows) == (D(2019, 12, 31), D(2019, 12, 30), "ok", 0)
    assert wh.read("dds_fact.invoice").count() == 4


def test_incremental_into_empty_warehouse_loads_everything(spark):
    wh = _scenario_warehouse(spark, ROWS)
    run = loads.fact_load(wh, today=TODAY)
    assert run.window_start == D(2019, 1, 5) and wh.read("dds_fact.invoice").count() == 4


def test_late_row_is_skipped_then_repaired_by_range(spark):
    wh = _scenario_warehouse(spark, ROWS)
    loads.fact_load(wh, "1", today=TODAY)
    wh.append("nds.invoice", spark.createDataFrame([_inv(5, D(2019, 3, 8))], schemas.INVOICE))
    loads.fact_load(wh, today=TODAY)
    assert wh.read("dds_fact.invoice").count() == 4
    loads.fact_load(wh, "0", D(2019, 3, 8), D(2019, 3, 8), today=TODAY)
    assert wh.read("dds_fact.invoice").count() == 5 and wh.read("data_mart.sales").count() == 5
    assert loads.watermark(wh) == D(2019, 12, 31)


def test_moved_invoice_keeps_one_copy_and_empty_month_disappears(spark):
    wh = _scenario_warehouse(spark, ROWS)
    loads.fact_load(wh, "1", today=TODAY)
    moved = [_inv(1, D(2019, 2, 5))] + ROWS[1:]
    wh.overwrite("nds.invoice", spark.createDataFrame(moved, schemas.INVOICE))
    loads.fact_load(wh, "0", D(2019, 2, 1), D(2019, 2, 28), today=TODAY)
    fact = wh.read("dds_fact.invoice").where(F.col("invoice_id") == "100-00-0001").collect()
    mart = wh.read("data_mart.sales").where(F.col("invoice_id") == "100-00-0001").collect()
    assert [r["date_id"] for r in fact] == [20190205]
    assert [r["date"] for r in mart] == [D(2019, 2, 5)]
    assert not os.path.exists(wh.path("dds_fact.invoice").replace("file:", "") + "/month_key=201901")


def test_nulled_rating_replaces_every_column(spark):
    wh = _scenario_warehouse(spark, ROWS)
    loads.fact_load(wh, "1", today=TODAY)
    changed = [ROWS[0], _inv(2, D(2019, 3, 8), rating=None)] + ROWS[2:]
    wh.overwrite("nds.invoice", spark.createDataFrame(changed, schemas.INVOICE))
    loads.fact_load(wh, "0", D(2019, 3, 1), D(2019, 3, 31), today=TODAY)
    assert wh.read("dds_fact.invoice").where(F.col("invoice_id") == "100-00-0002").first()["rating"] is None
    assert wh.read("data_mart.sales").where(F.col("invoice_id") == "100-00-0002").first()["rating"] is None
    assert wh.read("data_mart.sales").where(F.col("invoice_id") == "100-00-0001").first()["rating"] == Decimal("9.1")


def test_one_date_only_is_an_error_before_any_write(spark):
    wh = _scenario_warehouse(spark, ROWS)
    with pytest.raises(ValueError):
        loads.fact_load(wh, "0", D(2019, 1, 1), None, today=TODAY)
    assert wh.read("meta.meta_dds_loads").count() == 0 and wh.read("dds_fact.invoice").count() == 0


def test_out_of_calendar_invoice_fails_the_load_without_writes(spark):
    wh = _scenario_warehouse(spark, ROWS)
    loads.fact_load(wh, "1", today=TODAY)
    wh.append("nds.invoice", spark.createDataFrame([_inv(6, D(2031, 1, 1))], schemas.INVOICE))
    run = loads.fact_load(wh, today=TODAY)
    assert run.status != "ok"
    assert wh.read("dds_fact.invoice").count() == 4 and wh.read("data_mart.sales").count() == 4
    assert wh.read("meta.load_errors").count() == 1
    assert loads.watermark(wh) == D(2019, 12, 31)


def test_stopped_load_rerun_equals_uninterrupted(spark):
    once = _scenario_warehouse(spark, ROWS)
    loads.fact_load(once, "1", today=TODAY)
    once.append("nds.invoice", spark.createDataFrame([_inv(7, D(2020, 1, 10))], schemas.INVOICE))
    loads.fact_load(once, today=TODAY)

    twice = _scenario_warehouse(spark, ROWS)
    loads.fact_load(twice, "1", today=TODAY)
    twice.append("nds.invoice", spark.createDataFrame([_inv(7, D(2020, 1, 10))], schemas.INVOICE))
    loads.rerun_after_stop(twice, "fact", today=TODAY)

    for name in ("dds_fact.invoice", "data_mart.sales"):
        assert sorted(map(tuple, once.read(name).collect())) == sorted(map(tuple, twice.read(name).collect()))
    assert _audit(once) == _audit(twice)


def test_day_partitions_move_invoices_the_same_way(spark):
    wh = _scenario_warehouse(spark, ROWS, grain="day")
    loads.fact_load(wh, "1", today=TODAY)
    moved = [_inv(1, D(2019, 2, 5))] + ROWS[1:]
    wh.overwrite("nds.invoice", spark.createDataFrame(moved, schemas.INVOICE))
    loads.fact_load(wh, "0", D(2019, 2, 1), D(2019, 2, 28), today=TODAY)
    fact = wh.read("dds_fact.invoice").where(F.col("invoice_id") == "100-00-0001").collect()
    assert [r["date_id"] for r in fact] == [20190205]
    assert wh.read("data_mart.sales").count() == 4
    root = wh.path("dds_fact.invoice").replace("file:", "")
    assert not os.path.exists(root + "/day_key=20190105") and os.path.exists(root + "/day_key=20190205")
