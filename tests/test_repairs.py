"""Loads that renew part of a warehouse: against SQL on generated tables, and on small made-up feed lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tests.test_golden import ROWS, _scenario_warehouse
from tillwright import schemas
from tillwright.plans import history, loads
from tillwright.plans.warehouse import Warehouse
from tillwright.sources.tables import TableFolder

D = dt.date


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_history_merge_keeps_other_versions(spark, data_root):
    t = TableFolder(spark, os.path.join(data_root, "sf0.001"))
    cut = F.col("recorded_at") >= F.lit(dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc))
    wh = Warehouse.fresh(spark, "history-test")
    wh.overwrite("nds.customer_history", history.customer_history(t.shoppers, t.shopper_changes.where(~cut)))
    before = set(rows(wh.read("nds.customer_history"), "*"))
    fresh = t.shopper_changes.where(cut)
    changed = {r.customer_id for r in history.merge_changes(wh, t.shoppers, t.shopper_changes, fresh).collect()}
    after = set(rows(wh.read("nds.customer_history"), "*"))
    assert changed and {r[1] for r in before ^ after} == changed
    assert {r[1:] for r in after} == {r[1:] for r in rows(history.customer_history(t.shoppers, t.shopper_changes), "*")}
    assert history.merge_changes(wh, t.shoppers, t.shopper_changes, fresh).count() == 0


def test_new_customers_leave_earlier_numbers_alone(spark):
    wh = _scenario_warehouse(spark, ROWS)
    first = set(rows(loads.customer_slots(wh), "*"))
    assert set(rows(loads.customer_slots(wh), "*")) == first
    new = spark.createDataFrame([(900 + i, "Member", "Female", D(2020, 1, 1), D(5999, 12, 31)) for i in range(3)], schemas.CUSTOMER)
    wh.append("nds.customer", new)
    grown = set(rows(loads.customer_slots(wh), "*"))
    assert first < grown and len(grown - first) == 3
    slots = sorted(r[3] for r in grown if r[:2] == ("Member", "Female"))
    assert slots == list(range(len(slots)))
