"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from obsflow.cli import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"score_observations", "latest_by_key", "ingest_observations", "sort_by"} <= set(jobs)
    assert not any(name.startswith("read_") or name.endswith("_stream") for name in jobs)


def test_runs_a_job_to_an_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "ratio")
    main(["ratio_report", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/obs_store.parquet").count()
