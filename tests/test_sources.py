"""Tests for file formats, the shared folder and the CLI."""

from itertools import product
from types import SimpleNamespace

import pytest

from scoreframe import cli
from scoreframe.sources.formats import CSV
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize, shared_folder
from tests.odd_rows import ROSTER
from tests.support import Tables, assert_same_rows


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    edge_cases = ["", "a", " ", ",", '"', "\\", "\n", "\r", "#", "\0", "\ufeff", "🏈"]
    texts = [
        None,
        "N/A",
        "null",
        *{"".join(parts) for parts in product(edge_cases, repeat=3)},
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    assert_same_rows(
        OutputFolder(spark, tmp_path).table("texts").publish(df, CSV), rows
    )


def test_table_can_be_overwritten_while_reading_from_it(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.publish(spark.range(3))
    table.publish(table.read().filter("id > 0"))
    assert (original_df.count(), table.read().count()) == (3, 2)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_runs_job_with_options(spark, tmp_path, capsys):
    inputs = Tables.write(tmp_path / "in", roster=ROSTER)
    cli.main(
        [
            "roster_head_tail",
            "--data",
            inputs.dir,
            "--out",
            str(tmp_path),
            "--head",
            "2",
        ]
    )
    assert (
        OutputFolder(spark, tmp_path).table("results/roster_head_tail").read().count()
        == 5
    )
    assert "tail" in capsys.readouterr().out


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--data" in capsys.readouterr().out
