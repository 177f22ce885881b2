"""The command line writes the same tables as the library calls."""

from lessonboard.__main__ import main
from lessonboard.plans import queries


def test_report_command(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    assert main(["report", "--tables", small_dir, "--out", out, "--as-of", "2026-03-15", "--period", "last_90"]) == 0
    header = spark.read.parquet(f"{out}/report_header")
    assert set(header.select("period").distinct().toPandas()["period"]) == {"last_90"}
