"""The command-line runner."""

from __future__ import annotations

from lakeshore.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "busiest_airports_from_raw" in listed


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "routes")
    assert main(["top_routes", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_output_folder_is_never_replaced(spark, sf001, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "routes")
    main(["top_routes", sf001, "--output", out])
    with pytest.raises(AnalysisException):
        main(["top_routes", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 10
