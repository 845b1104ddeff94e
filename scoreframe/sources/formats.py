"""File formats for output tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Format:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    source: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the rows to a new directory, failing if it already exists."""
        rows.write.format(self.source).options(**self.write_options).save(path)

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType
    ) -> DataFrame:
        """Read files or directories with an explicit schema."""
        reader = spark.read.format(self.source).options(**self.read_options)
        return reader.schema(schema).load(paths)


# Escape quotes by doubling them, preserve surrounding whitespace and allow multiline quoted fields.
_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_CSV_WRITE = {
    **_CSV,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without charToEscapeQuoteEscaping, the reader treats a NUL next to a quote as an escape character.
_CSV_READ = {
    **_CSV,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}

# Spark reads quoted empty strings as null unless nullValue is set, so use a Unicode noncharacter
# as the sentinel. Unquoted empty fields are always read as null.
_NULL_SENTINEL = "\uffff"

PARQUET = Format("parquet", "parquet")
TEXT = Format("text", "text")
CSV = Format("csv", "csv", _CSV_WRITE, {**_CSV_READ, "nullValue": _NULL_SENTINEL})

FORMATS = {file_format.name: file_format for file_format in (PARQUET, TEXT, CSV)}
