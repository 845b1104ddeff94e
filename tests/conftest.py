"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path
from random import Random

import pytest

from scoreframe.session import get_session
from scoreframe.sources.formats import Format
from tests.odd_rows import EDGE_CASE_ROWS
from tests.scramble import fuzz_rows
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="mixed",
        help="comma-separated inputs to compare the jobs on: mixed (sf0.01 plus odd rows), empty, "
        "scrambled (with any suffix as a seed), or the name of a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables", "mixed").split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    if request.param == "empty":
        return Tables.write(tmp_path_factory.mktemp("empty"))
    if request.param == "mixed":
        generated = Tables(data_root / "sf0.01")
        rows = {
            table: generated.rows(table) + edge_cases
            for table, edge_cases in EDGE_CASE_ROWS.items()
        }
        return Tables.write(tmp_path_factory.mktemp("mixed"), **rows)
    if request.param.startswith("scrambled"):
        generated, rng = Tables(data_root / "sf0.01"), Random(request.param)
        rows = {
            table: fuzz_rows(table, generated.rows(table), rng)
            for table in EDGE_CASE_ROWS
        }
        return Tables.write(tmp_path_factory.mktemp("scrambled"), **rows)
    return Tables(data_root / request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_large_data(settings):
    """Disable auto broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def crash_at(monkeypatch):
    """Return a function that makes a table's nth write fail after the data, before the manifest."""

    def inject_failure(table: str, write_no: int = 1) -> None:
        original_write, written_paths = Format.write, []

        def failing_write(self, df, path):
            original_write(self, df, path)
            if f"/{table}/" in path:
                written_paths.append(path)
                if len(written_paths) == write_no:
                    raise RuntimeError("simulated crash")

        monkeypatch.setattr(Format, "write", failing_write)

    return inject_failure
