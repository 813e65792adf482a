"""How typed feed lines are stored."""

from tests.test_golden import _raw_line
from tillwright import jobs


def test_lines_of_a_month_share_a_file_whatever_task_read_them(spark, tmp_path):
    for i in range(4):
        _raw_line(spark, invoice_id=f"123-45-678{i}").write.mode("append").parquet(f"{tmp_path}/invoice_feed.parquet")
    typed = jobs.feed_ingest(spark, str(tmp_path))
    assert typed.count() == 4
    assert len([f for f in typed.inputFiles() if "month_key=201901" in f]) == 1
