"""Shared input loading, checkpointing and output handling for resumable enrichment jobs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from scoreframe.operators.enrichment import VISIT_COLUMNS, Visited, visit_due
from scoreframe.operators.page_readers import PageReader
from scoreframe.operators.progress import SavedProgress
from scoreframe.operators.working_table import CAREERS, WorkingTable
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import read_table, table_path
from scoreframe.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


class EnrichmentRun:
    """The initial working table, fetch log and output folder of an enrichment run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        careers: str | None,
        pages_per_batch: int,
    ):
        self.start = WorkingTable.find(spark, data_dir, careers, out_dir)
        self.output = OutputFolder(spark, out_dir)
        self.fetches = read_table(spark, data_dir, "player_fetches")
        self._data_dir = data_dir
        self._pages_per_batch = pages_per_batch

    def progress(self, reader: PageReader) -> SavedProgress:
        """Return the checkpoint holding the reader's results from this run and earlier ones."""
        batches = self.output.table(f"progress/{reader.__name__}")
        log_name = table_path(self._data_dir, "player_fetches")
        return SavedProgress(batches, reader, log_name, self._pages_per_batch)

    def until_limit(
        self, rows: DataFrame, reader: PageReader, is_due: Column
    ) -> Visited:
        """Enrich the due rows in roster order, stopping at the first rate limit."""
        return visit_due(
            rows, self.fetches, self.progress(reader), is_due, stop_on_limit=True
        )

    def save(
        self, rows: DataFrame, complete: bool, table: str = CAREERS, **facts
    ) -> DataFrame:
        """Write the rows as CSV and return them as the next run will read them."""
        if not complete:
            log.warning(
                "Rate limits left rows unfinished: %s is marked as incomplete", table
            )
        rows = rows.drop(*VISIT_COLUMNS)
        return self.output.table(table).publish(rows, CSV, complete=complete, **facts)
