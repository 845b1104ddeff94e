"""Shared fixtures for the generated corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    return lambda table: pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows):
    return {row["doc_id"]: row["text"] for row in corpus_rows("documents")}
