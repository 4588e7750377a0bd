"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from tierline.__main__ import main


def test_cli_writes_job_result(spark, sf0001, scratch):
    out = f"{scratch}/late"
    main(["plans.orders:late_line_report", sf0001, "--out", out, "--run-time", "2024-07-03 12:00:00"])
    assert spark.read.parquet(out).columns == ["month", "lines", "late_lines", "max_lag_days"]
    assert spark.read.parquet(out).count() > 0
