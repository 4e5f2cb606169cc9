"""The command line lists and runs the jobs."""

import os

from ordermart.__main__ import jobs, main


def test_run_writes_a_report(spark, data_root, tmp_path):
    out = str(tmp_path / "dashboard")
    assert main(["run", "city_dashboard", "--tables", os.path.join(data_root, "sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
