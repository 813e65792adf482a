"""The end-to-end run, and fact loads that fail half-way."""

import os

from pyspark.sql import functions as F

from tillwright.plans import loads
from tillwright.plans.warehouse import Warehouse
from tillwright.sources.tables import TableFolder


def test_run_delivers_every_loadable_invoice_and_a_failed_load_changes_nothing(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    wh = Warehouse.from_export(spark, folder, "run-test")
    raw = TableFolder(spark, folder).invoice_feed
    # Made-up lines that later layers refuse.
    odd = raw.where("branch = 'A' and date like '%/2019'").limit(1)
    raw = raw.unionByName(odd.withColumn("branch", F.lit("AB"))).unionByName(odd.withColumn("date", F.lit("1/1/2031")))

    steps = {r.step: r for r in loads.warehouse_run(wh, raw).collect()}
    assert {r.status for r in steps.values()} == {"ok"}
    invoices, fact, mart = (wh.read(n) for n in ("nds.invoice", "dds_fact.invoice", "data_mart.sales"))
    assert steps["invoices"].rows > 0
    assert fact.count() == invoices.count() == steps["fact_full"].rows
    assert mart.count() == invoices.where("date is not null").count() == steps["mart"].rows
    reasons = {r.reason for r in wh.read("meta.feed_rejects").select("reason").distinct().collect()}
    assert {"wide_branch", "outside_calendar"} <= reasons

    stored = [sorted(map(str, wh.read(n).collect())) for n in ("dds_fact.invoice", "data_mart.sales")]
    wh.upsert("nds.invoice", invoices.where("date is not null").limit(5).withColumn("quantity", F.lit(77)).checkpoint())
    broken = lambda fact, *rest: fact.withColumn("date", F.raise_error(F.lit("no space left")).cast("date"))
    monkeypatch.setattr(loads, "mart_rows", broken)
    assert loads.fact_load(wh, "1").status != "ok"
    assert stored == [sorted(map(str, wh.read(n).collect())) for n in ("dds_fact.invoice", "data_mart.sales")]
