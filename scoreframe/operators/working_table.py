"""Locate the careers working table, read it from any supported format, and parse its columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType

from scoreframe.functions.numbers import finite_or_null, number, whole
from scoreframe.functions.text import is_missing, count_occurrences
from scoreframe.operators.columns import ensure_columns, quoted
from scoreframe.operators.ordering import with_ordinal
from scoreframe.sources.files import fingerprint
from scoreframe.sources.inputs import resolve_table_location, read_table
from scoreframe.sources.outputs import OutputTable
from scoreframe.sources.schemas import (
    STAT_COLUMNS,
    INT,
    LEGACY_HEADERS,
    RATE_COLUMNS,
    SCHEMAS,
    TRAIT_COLUMNS,
)

# Output table that each enrichment job writes and the next one reads as input.
CAREERS = "careers"

# League ID for single-league files, which have no league column.
DEFAULT_LEAGUE_ID = 1


def read_entries(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read roster entries with the declared schema of ``table``, keeping any extra columns.

    ``location`` may point to a job's output table, a CSV file, or Parquet data.
    """
    location = str(location)
    output_table = OutputTable(spark, location)
    if location.lower().endswith(".csv"):
        df = read_careers_csv(spark, location)
    else:
        df = (
            output_table.read()
            if output_table.newest()
            else spark.read.parquet(location)
        )
    return ensure_columns(df, SCHEMAS[table])


@dataclass(frozen=True)
class WorkingTable:
    """A job's input careers table, and whether the run that produced it was ``complete``."""

    spark: SparkSession
    location: str
    files: str
    complete: bool

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        data_dir: str,
        careers: str | None = None,
        out_dir: str | None = None,
    ) -> WorkingTable:
        """Locate the table at ``careers``, else the latest job output, else ``saved_careers``.

        Job output is looked up in the output directory first, then in the input directory.
        """
        candidates = (
            [careers]
            if careers
            else [f"{d}/{CAREERS}" for d in (out_dir, data_dir) if d]
        )
        for location in map(str, candidates):
            if version := OutputTable(spark, location).newest():
                return cls(
                    spark, location, version.path, version.facts.get("complete", True)
                )
        input_path = str(
            careers or resolve_table_location(spark, data_dir, "saved_careers")
        )
        return cls(spark, input_path, input_path, complete=True)

    def read(self) -> DataFrame:
        """Read the table with all declared columns and any extra ones."""
        return read_entries(self.spark, self.location, "saved_careers")

    def fingerprint(self) -> str:
        """Return a fingerprint that lets a restarted job detect changes to the table."""
        return fingerprint(self.spark, self.files)


def read_careers(
    spark: SparkSession, data_dir: str, careers: str | None = None
) -> DataFrame:
    """Read the declared columns of the working table."""
    df = WorkingTable.find(spark, data_dir, careers).read()
    return df.select(SCHEMAS["saved_careers"].names)


def read_full_roster(
    spark: SparkSession, data_dir: str, roster: str | None = None
) -> DataFrame:
    """Read all columns of the roster, or of the table at ``roster`` if given."""
    return read_entries(
        spark, roster or resolve_table_location(spark, data_dir, "roster"), "roster"
    )


def read_roster(
    spark: SparkSession, data_dir: str, roster: str | None = None
) -> DataFrame:
    """Return only the declared columns from ``read_full_roster``."""
    return read_full_roster(spark, data_dir, roster).select(SCHEMAS["roster"].names)


def read_prospects(
    spark: SparkSession, data_dir: str, careers: str | None = None
) -> DataFrame:
    """Read each career's label and draft details, with its traits as finite doubles or null."""
    careers_df = read_careers(spark, data_dir, careers).select(
        "entry_id", "player_id", "draft_year", "pick", "college", "team", "successful"
    )
    traits = [finite_or_null(name).alias(name) for name in TRAIT_COLUMNS]
    traits_df = read_table(spark, data_dir, "prospects").select("entry_id", *traits)
    return careers_df.join(traits_df, "entry_id", "left")


def read_careers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a careers CSV file with a current or legacy header (``Year``, ``Rec/Game``).

    Columns are matched by header name. If the file has no entry IDs, they are assigned in year and
    pick order.
    """
    # The file is splittable across tasks unless a quoted field spans multiple lines.
    unbalanced_lines = spark.read.text(path).filter(
        count_occurrences("value", '"') % 2 == 1
    )
    df = spark.read.options(
        header=True, multiLine=not unbalanced_lines.isEmpty(), escape='"'
    ).csv(path)
    headers = [name.removeprefix("\ufeff").lower() for name in df.columns]
    renames = {old: new for old, new in LEGACY_HEADERS.items() if new not in headers}
    df = df.toDF(*[renames.get(name, name) for name in headers])
    data_types = {field.name: field.dataType for field in SCHEMAS["saved_careers"]}
    df = df.withColumns(
        {n: _parse(n, data_types[n]) for n in df.columns if n in data_types}
    )
    if "entry_id" not in df.columns:
        slot_keys = [name for name in ("draft_year", "pick") if name in df.columns]
        order = [
            quoted(name).asc_nulls_last()
            for name in dict.fromkeys(slot_keys + df.columns)
        ]
        numbered, _ = with_ordinal(df, order)
        df = numbered.select(
            (col("ordinal") + 1).alias("entry_id"), *map(quoted, df.columns)
        )
    if "league_id" not in df.columns:
        df = df.withColumn("league_id", lit(DEFAULT_LEAGUE_ID).cast("bigint"))
    return df


def typed_columns(*names: str, computed: Column | None = None) -> list[Column]:
    """Return the named working table columns, with stat columns parsed as numbers.

    Rows where ``computed`` is true hold freshly computed stats and skip the magnitude check.
    """

    def parse_stat(name: str) -> Column:
        value = number(name)
        if computed is not None:
            value = when(computed, col(name).try_cast("double")).otherwise(value)
        return (value if name in RATE_COLUMNS else value.cast("bigint")).alias(name)

    return [parse_stat(name) if name in STAT_COLUMNS else col(name) for name in names]


def is_pending(required: Sequence[str] = ("career_av",)) -> Column:
    """Return whether a working table row is still missing any required stat."""
    return reduce(or_, map(is_missing, required))


def _parse(column: str, data_type: DataType) -> Column:
    """Cast a CSV column, accepting years and picks like ``29.0`` that a plain cast rejects."""
    return (
        whole(column).cast(data_type)
        if data_type == INT
        else col(column).try_cast(data_type)
    )
