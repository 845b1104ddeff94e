"""Output tables stored as immutable, numbered versions.

A version is committed by writing its manifest after all of its data. A failed job therefore leaves
the last committed version intact, readers never see partial writes, and a job can safely read the
table it is replacing. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreframe.sources.files import Folder
from scoreframe.sources.formats import FORMATS, PARQUET, Format
from scoreframe.sources.workspace import new_run_folder

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``facts`` holds job metadata, such as ``complete``."""

    path: str
    facts: dict
    format: str
    schema: dict


class OutputTable:
    """A versioned table stored under a single directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._folder = Folder(spark, self.location)

    def _version_names(self) -> list[str]:
        return sorted(self._folder.names("v" + "[0-9]" * _VERSION_DIGITS), reverse=True)

    def versions(self) -> Iterator[TableVersion]:
        """Yield committed versions, newest first."""
        for version_name in self._version_names():
            if self._folder.has(f"{version_name}/{MANIFEST}"):
                manifest = json.loads(
                    self._folder.read_text(f"{version_name}/{MANIFEST}")
                )
                yield TableVersion(f"{self.location}/{version_name}", **manifest)

    def versions_with(self, **facts) -> list[TableVersion]:
        """Return committed versions whose metadata includes ``facts``, newest first."""
        return [
            version
            for version in self.versions()
            if facts.items() <= version.facts.items()
        ]

    def newest(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def read(self, versions: Sequence[TableVersion] | None = None) -> DataFrame:
        """Read the union of the given versions, or the latest version by default."""
        versions = versions or [self.newest()]
        if versions[0] is None:
            raise FileNotFoundError(f"No finished version of {self.location}")
        file_format = FORMATS[versions[0].format]
        schema = StructType.fromJson(versions[0].schema)
        return file_format.read(
            self.spark, [version.path for version in versions], schema
        )

    def publish(
        self, rows: DataFrame, file_format: Format = PARQUET, **facts
    ) -> DataFrame:
        """Commit the rows as the next version and return a DataFrame over the written files."""
        version_number = (
            max((int(name[1:]) for name in self._version_names()), default=0) + 1
        )
        version_name = f"v{version_number:0{_VERSION_DIGITS}d}"
        manifest = {
            "facts": facts,
            "format": file_format.name,
            "schema": rows.schema.jsonValue(),
        }
        version = TableVersion(f"{self.location}/{version_name}", **manifest)
        file_format.write(rows, version.path)
        self._folder.write_text(f"{version_name}/{MANIFEST}", json.dumps(manifest))
        log.info("Wrote %s", version.path)
        return self.read([version])

    def publish_once(
        self, build_fn: Callable[[], DataFrame], file_format: Format = PARQUET, **facts
    ) -> DataFrame:
        """Reuse the latest version if its metadata equals ``facts``, or publish ``build_fn()``."""
        latest_version = self.newest()
        if latest_version and latest_version.facts == facts:
            log.info("Keeping %s", latest_version.path)
            return self.read([latest_version])
        return self.publish(build_fn(), file_format, **facts)


class OutputFolder:
    """A job's output directory. Defaults to a new run directory under the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.location = str(out_dir or new_run_folder(spark)).rstrip("/")

    def table(self, name: str) -> OutputTable:
        """Return the output table with the given name."""
        return OutputTable(self.spark, f"{self.location}/{name}")
