"""Text survives CSV staging exactly; delivered files are never read in another file's column order."""

import pytest

from tillwright.sources.csv_stage import bulk_load_csv, write_headerless_csv
from tillwright.sources.feed import read_feed_csv


def test_outer_spaces_empty_text_and_null(spark, tmp_path):
    rows = [(1, " Cash "), (2, ""), (3, None), (4, 'a "b", c\nd'), (5, "\\N"), (6, "null"), (7, '"')]
    df = spark.createDataFrame(rows, "id int, payment string")
    write_headerless_csv(df, str(tmp_path / "stage"))
    assert sorted(map(tuple, bulk_load_csv(spark, str(tmp_path / "stage"), df.schema).collect())) == rows
    written = "".join(part.read_text() for part in (tmp_path / "stage").glob("part-*.csv")).splitlines()
    assert {"3,", '2,""'} <= set(written)


def test_files_with_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Invoice ID,Branch,City\n1,A,Yangon\n")
    (tmp_path / "b.csv").write_text("invoice id,branch,city\n2,B,Mandalay\n")
    got = read_feed_csv(spark, str(tmp_path)).select("branch", "city").collect()
    assert sorted(map(tuple, got)) == [("A", "Yangon"), ("B", "Mandalay")]
    (tmp_path / "c.csv").write_text("Invoice ID,City,Branch\n3,Naypyitaw,C\n")
    with pytest.raises(Exception, match="header"):
        read_feed_csv(spark, str(tmp_path)).select("branch", "city").collect()
