"""Parse pages in checkpointed batches so that a restart skips completed work."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreframe import __version__
from scoreframe.operators.fetch_log import select_rows_by_key_range
from scoreframe.operators.page_readers import PageReader
from scoreframe.sources.outputs import OutputTable

log = logging.getLogger(__name__)

# About 25 GB of HTML, or a few minutes of work on one machine. Increase this on a large cluster.
PAGES_PER_BATCH = 5_000_000


@dataclass(frozen=True)
class SavedProgress:
    """One reader's parsed results for one fetch log, checkpointed after each batch.

    Stored fetches are immutable, so their results stay valid for all later runs of the same
    release, regardless of the input rows. ``log_name`` identifies the fetch log a batch came from.
    """

    batches: OutputTable
    reader: PageReader
    log_name: str
    pages_per_batch: int = PAGES_PER_BATCH

    def read(self, fetches: DataFrame, requested: DataFrame) -> DataFrame:
        """Return results by ``fetch_id`` for the requested fetches and those from earlier runs.

        Only pages without a checkpointed result are parsed, one id range at a time. A crash loses
        only the range in progress.
        """
        pending_ids = requested.select("fetch_id")
        metadata = {"log": self.log_name, "release": __version__}
        if saved_versions := self.batches.versions_with(**metadata):
            pending_ids = pending_ids.join(
                self.batches.read(saved_versions), "fetch_id", "left_anti"
            )
        pages = fetches.select("fetch_id", "html")
        pending_batches = select_rows_by_key_range(
            pages, pending_ids, max_rows=self.pages_per_batch
        )
        for batch_number, batch in enumerate(pending_batches, 1):
            self.batches.publish(self.reader(batch), **metadata)
            log.info("Saved batch %d of %d", batch_number, len(pending_batches))
        return self.batches.read(self.batches.versions_with(**metadata))
