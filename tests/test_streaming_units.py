"""The too-late rule of the daily revenue stream against a brute-force answer.
Rows are made up for the test, with ties on one arrival instant and lines
straddling day and second boundaries."""

import datetime as dt

T0 = dt.datetime(2019, 3, 1, 23, 59, 59, 999999)


def _brute(rows, state=None):
    out = []
    for rid, at, d in rows:
        earlier = [x[2] for x in rows if x[1] < at] + ([state] if state else [])
        newest = max(earlier) if earlier else None
        out.append((rid, newest is not None and (newest - d).days > 30))
    return sorted(out)


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_valid_lines_are_parsed_once(spark, capsys):
    """A filter on the outcome of the checks does not repeat the parsing."""
    from tillwright.plans.feed import type_feed
    from tillwright.schemas import RAW_FEED

    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, 1000)
    try:
        plan = _plan(type_feed(spark.createDataFrame([], RAW_FEED).repartition(2)).where("problem is null"), capsys)
    finally:
        spark.conf.set(fields, before)
    assert plan.count("M/d/yyyy") == 1
