"""Loads that fail or stop while they change tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.test_golden import ROWS, TODAY, _inv, _scenario_warehouse
from tillwright import schemas
from tillwright.plans import loads, publication

D = dt.date
TABLES = ("dds_fact.invoice", "data_mart.sales")


def content(wh, *names):
    return [sorted(map(str, wh.read(n).collect())) for n in names or TABLES]


def with_new_invoices(spark):
    """A loaded warehouse to which a changed, a moved and a new invoice have come."""
    wh = _scenario_warehouse(spark, ROWS)
    loads.fact_load(wh, "1", today=TODAY)
    new = [_inv(1, D(2019, 3, 9)), _inv(3, D(2019, 3, 11), rating=None), _inv(7, D(2019, 3, 12))]
    wh.upsert("nds.invoice", spark.createDataFrame(new, schemas.INVOICE))
    return wh


def load_march(wh, **options):
    return loads.fact_load(wh, "0", D(2019, 3, 1), D(2019, 3, 31), today=TODAY, **options)


@pytest.fixture(scope="module")
def loaded(spark):
    wh = with_new_invoices(spark)
    assert load_march(wh).status == "ok"
    return content(wh)


@pytest.mark.parametrize("step", ["staged", "fact", "mart"])
def test_failed_load_restores_both_tables(spark, loaded, step):
    wh = with_new_invoices(spark)
    before = content(wh)

    def fail(name):
        if name == step:
            raise OSError("no space left on device")

    run = load_march(wh, on_step=fail)
    assert (run.status, run.fact_rows, run.refused) == ("no space left on device", 0, False)
    assert content(wh) == before
    assert wh.read("meta.load_errors").first()["message"] == "-1. error. no space left on device"
    assert wh.read("meta.meta_dds_loads").where("status = 'no space left on device'").count() == 1
    assert load_march(wh).fact_rows == 4 and content(wh) == loaded


@pytest.mark.parametrize("table", TABLES)
def test_next_load_finishes_one_that_died_while_it_replaced_a_month(spark, loaded, monkeypatch, table):
    wh = with_new_invoices(spark)
    replace = publication.replace_partitions

    def die(rows, path, part, emptied):
        if path != wh.path(table):
            return replace(rows, path, part, emptied)
        replace(rows.limit(0), path, part, [201903])  # The old rows are gone, the new ones not there yet.
        raise loads.LoadInterrupted

    with monkeypatch.context() as patched, pytest.raises(loads.LoadInterrupted):
        patched.setattr(publication, "replace_partitions", die)
        load_march(wh)
    assert wh.read(table).count() < 4
    assert publication.finish_stopped(wh) == 1 and content(wh) == loaded
    assert publication.finish_stopped(wh) == 0
    load_march(wh)
    assert content(wh) == loaded and wh.read("meta.meta_dds_loads").where("status = 'ok'").count() == 2


def test_dimensions_change_together(spark):
    wh = _scenario_warehouse(spark, ROWS)
    names = [f"dds_dim.{n}" for n in ("customer", "branch", "product")]
    before = content(wh, *names)
    good = wh.read("nds.branch").checkpoint()
    wh.overwrite("nds.branch", good.withColumn("branch_name", F.lit("AB ")))
    report = loads.dim_load(wh, TODAY).collect()
    assert {(r.dimension, r.violations, r.written) for r in report} == {("customer", 0, False), ("branch", 2, False), ("product", 0, False)}
    assert content(wh, *names) == before

    def fail(name):
        if name == "dds_dim.branch":
            raise OSError("disk gone")

    wh.overwrite("nds.branch", good.withColumn("branch_name", F.lit("Z")))
    with pytest.raises(OSError):
        loads.dim_load(wh, TODAY, on_step=fail)
    assert content(wh, *names) == before
    assert sorted(r.message for r in wh.read("meta.load_errors").collect()) == [
        "-1. error. 2 violations in dimension branch", "-1. error. disk gone"]
    assert all(r.written for r in loads.dim_load(wh, TODAY).collect()) and wh.read("dds_dim.branch").first().branch_name == "Z"


def test_backfill_goes_on_after_a_stop(spark):
    full = _scenario_warehouse(spark, ROWS)
    loads.fact_load(full, "1", today=TODAY)
    wh, done = _scenario_warehouse(spark, ROWS), []

    def stop(name):
        done.append(name)
        if done.count("mart") == 3:
            raise loads.LoadInterrupted

    with pytest.raises(loads.LoadInterrupted):
        loads.backfill_by_month(wh, TODAY, stop)
    assert len(loads.backfill_by_month(wh, TODAY)) == 10
    assert content(wh) == content(full)
    audit = wh.read("meta.meta_dds_loads").orderBy("start_date_nds").collect()
    assert [(r.start_date_nds.month, r.end_date_nds.month, r.status) for r in audit] == [(m, m, "ok") for m in range(1, 13)]


def test_backfill_searches_whole_tables_once(spark, monkeypatch):
    """An invoice that moved to another month is found, though no load but the first look reads all months."""
    wh, full = with_new_invoices(spark), with_new_invoices(spark)
    for w in (wh, full):
        w.upsert("nds.invoice", spark.createDataFrame([_inv(2, D(2019, 11, 5))], schemas.INVOICE))
    loads.fact_load(full, "1", today=TODAY)
    searched, stored = [], type(wh).stored
    monkeypatch.setattr(type(wh), "stored", lambda self, name: searched.append(name) or stored(self, name))
    runs = loads.backfill_by_month(wh, TODAY, together=3)
    assert [r.window_start.month for r in runs] == list(range(3, 13)) and {r.status for r in runs} == {"ok"}
    assert sorted(searched) == sorted(["nds.invoice", *TABLES])
    assert content(wh, "data_mart.sales") == content(full, "data_mart.sales")


@pytest.mark.parametrize("few_keys,many_files", [(publication.FEW_KEYS, publication.MANY_FILES), (0, 0)])
def test_merge_keeps_other_rows_whether_or_not_they_are_shuffled(spark, monkeypatch, few_keys, many_files):
    monkeypatch.setattr(publication, "FEW_KEYS", few_keys)
    monkeypatch.setattr(publication, "MANY_FILES", many_files)
    wh = _scenario_warehouse(spark, ROWS)
    new = spark.createDataFrame([_inv(1, D(2019, 3, 9)), _inv(7, D(2019, 3, 12))], schemas.INVOICE)
    ids = [r["invoice_id"] for r in new.collect()]
    expected = wh.read("nds.invoice").where(~F.col("invoice_id").isin(ids)).union(new).collect()
    wh.upsert("nds.invoice", new)
    assert content(wh, "nds.invoice") == [sorted(map(str, expected))]


def test_first_load_writes_each_row_once(spark, monkeypatch):
    """Months that a table does not hold yet are moved into it as they were staged."""
    wh = _scenario_warehouse(spark, ROWS)
    monkeypatch.setattr(publication, "replace_partitions", lambda *_: pytest.fail("rows are written again"))
    run = loads.fact_load(wh, "1", today=TODAY)
    assert run.status == "ok" and wh.read("dds_fact.invoice").count() == run.fact_rows == len(ROWS)


@pytest.mark.parametrize("step", ["fact", "mart"])
def test_failed_first_load_leaves_its_tables_empty(spark, step):
    wh, whole = _scenario_warehouse(spark, ROWS), _scenario_warehouse(spark, ROWS)

    def fail(name):
        if name == step:
            raise OSError("no space left on device")

    assert loads.fact_load(wh, "1", today=TODAY, on_step=fail).status == "no space left on device"
    assert content(wh) == [[], []]
    for w in (wh, whole):
        assert loads.fact_load(w, "1", today=TODAY).status == "ok"
    assert content(wh) == content(whole)


def test_stored_invoices_reach_fact_and_mart_without_a_shuffle(spark, monkeypatch):
    """They lie in files by month, as the rows of fact and mart do."""
    wh = _scenario_warehouse(spark, ROWS)
    wh.own("nds.invoice")
    dealt, by_range = [], DataFrame.repartitionByRange
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda self, *by: dealt.append(by) or by_range(self, *by))
    assert loads.fact_load(wh, "1", today=TODAY).status == "ok"
    assert dealt == []
