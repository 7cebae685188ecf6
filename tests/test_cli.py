"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from tickwise.__main__ import jobs, main


def test_jobs_cover_the_plan_modules():
    names = jobs()
    for job in ("crossovers", "upsert_prices", "retrieve_context", "resolve_index_membership", "volatility"):
        assert job in names


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["period_kpis", small_dir, out]) == 0
    assert spark.read.parquet(out).columns == ["symbol", "latest_close", "period_high", "period_low", "avg_volume"]
