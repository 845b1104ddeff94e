"""Tests for running the corpus jobs from the CLI."""

from scoreframe import cli
from scoreframe.llm import jobs
from scoreframe.sources.outputs import OutputFolder


def test_runs_job_with_cli_options(spark, data_root, tmp_path):
    available_jobs = cli.get_module_jobs(jobs)
    assert len(available_jobs) == 10
    common_args = [
        "--data",
        str(data_root / "sf0.001"),
        "--out",
        str(tmp_path),
        "--show",
        "0",
    ]
    cli.main(["nearest_embeddings", *common_args, "--k", "3"], available_jobs)
    actual = OutputFolder(spark, tmp_path).table("results/nearest_embeddings").read()
    assert {row.rank for row in actual.collect()} == {1, 2, 3}
