"""Approximate queries checked against exact answers computed by DuckDB."""

import math
import os

import pytest

from tests.oracle import duck
from tillwright import jobs
from tillwright.plans.reports import SALES_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_active_customers_within_five_percent(spark, folder):
    got = {r["month"]: r["active_customers"] for r in jobs.approx_active_customers_by_month(spark, folder).collect()}
    exact = dict(duck(folder).sql("SELECT strftime(date, '%Y-%m'), count(DISTINCT customer_id) FROM invoices "
                                  "WHERE date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_quantiles_rank_within_one_percent(spark, folder):
    con = duck(folder)
    totals = con.sql("""SELECT l.product_line_name, CAST(CAST(i.quantity * p.unit_price AS DECIMAL(16,2)) * 1.05
                        AS DECIMAL(18,4)) AS t FROM invoices i JOIN products p USING (product_id)
                        LEFT JOIN product_lines l USING (product_line_id)""").fetchall()
    by_line = {}
    for line, t in totals:
        by_line.setdefault(line, []).append(t)
    rows = jobs.approx_total_quantiles_by_line(spark, folder).collect()
    assert {r["product_line_name"] for r in rows} == set(by_line)
    for r in rows:
        values = sorted(by_line[r["product_line_name"]])
        n = len(values)
        assert r["invoices"] == n
        for q, got in ((0.5, r["median_total"]), (0.9, r["p90_total"])):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1, (r, q)


def test_heavy_hitters_reported_with_tight_counts(spark, folder):
    con = duck(folder)
    n = con.sql("SELECT count(*) FROM invoices").fetchall()[0][0]
    exact = dict(con.sql("SELECT product_id, count(*) FROM invoices GROUP BY 1").fetchall())
    got = {r["product_id"]: r["est_invoices"] for r in jobs.approx_top_products(spark, folder).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_sampled_revenue_within_bound(spark, folder):
    """The bound is four standard deviations of the estimator: groups with many
    sales always meet it, and only a rare small group may miss it by chance."""
    f = 0.1
    exact = duck(folder).sql(f"""
        SELECT strftime(s.date, '%Y-%m') AS month, b.branch_city, sum(CAST(s.total AS DOUBLE)) AS rev,
               sum(CAST(s.total AS DOUBLE) * CAST(s.total AS DOUBLE)) AS sq, count(s.total) AS n
        FROM ({SALES_SQL}) s LEFT JOIN branches b USING (branch_id) GROUP BY ALL""").fetchall()
    got = {(r["month"], r["branch_city"]): r["est_revenue"]
           for r in jobs.approx_revenue_by_city_month(spark, folder).collect()}
    assert set(got) == {(m, c) for m, c, _, _, _ in exact}
    missed = []
    for m, c, rev, sq, n in exact:
        bound = 4 * math.sqrt((1 - f) / f * (sq or 0.0))
        if abs(got[(m, c)] - (rev or 0.0)) > bound + 1e-6:
            missed.append((m, c, n))
    assert all(n < 50 for _, _, n in missed), missed
    assert len(missed) <= max(1, 0.01 * len(exact)), missed
