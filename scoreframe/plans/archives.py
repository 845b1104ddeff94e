"""CSV jobs: load, audit and profile archived files, and export the working table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from scoreframe.functions.arrays import index_of
from scoreframe.functions.csv_fields import split_raw_fields, unquote, strip_bom
from scoreframe.functions.numbers import number, zero_if_null
from scoreframe.functions.text import parse_boolean, present, trim
from scoreframe.operators.keyed import lookup, top_per_key
from scoreframe.operators.ordering import with_preceding_sums
from scoreframe.operators.working_table import WorkingTable, typed_columns
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LEGACY_HEADERS,
    SCHEMAS,
    TEXT,
    schema,
)
from scoreframe.sources.workspace import materialize

HEADER_LINE = 1

# Common target schema for all archived file layouts.
ARCHIVE_SCHEMA = schema(
    draft_year=INT,
    player=TEXT,
    player_id=TEXT,
    college=TEXT,
    pick=INT,
    team=TEXT,
    career_av=BIGINT,
    games_played=BIGINT,
    pro_bowls=BIGINT,
    all_pros=BIGINT,
    rec_per_game=DOUBLE,
    opoy=BOOLEAN,
    successful=BOOLEAN,
    note=TEXT,
)

# Classifications for lines after the header. The last three indicate a malformed line.
GOOD = "good"
BLANK = "blank"
REPEATED_HEADER = "repeated header"
MALFORMED_VERDICTS = NO_HEADER, BAD_QUOTING, WRONG_WIDTH = (
    "no header",
    "bad quoting",
    "wrong field count",
)

# Number of leading rows included in a file's profile.
PREVIEW_ROWS = 5


def csv_archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived CSV files into one typed table, mapping fields by each file's header.

    Writes valid rows to ``archive`` and malformed lines, with the reason, to
    ``archive_quarantine``. Rerunning the job overwrites both.
    """
    header_by_column = {column: header for header, column in LEGACY_HEADERS.items()}
    lines = _read_archive_lines(spark, data_dir)
    lowercase_header = transform("header", lambda name: lower(name))
    positions = [
        index_of(col("names"), header_by_column.get(n, n)).alias(n)
        for n in ARCHIVE_SCHEMA.names
    ]
    headers = (
        _parse_headers(lines)
        .withColumn("names", lowercase_header)
        .select("file_id", "header_line", "width", struct(*positions).alias("position"))
    )
    raw_values = {
        name: unquote(get("fields", col("position")[name]))
        for name in ARCHIVE_SCHEMA.names
    }
    typed_values = [
        _parse(col(field.name), field.dataType).alias(field.name)
        for field in ARCHIVE_SCHEMA
    ]
    verdict = col("verdict")
    error_record = struct(
        "file_id", "file_name", "line_no", verdict.alias("reason"), "line"
    )
    output_columns = (
        when(verdict == GOOD, struct("file_id", "line_no", *typed_values)).alias("row"),
        when(verdict.isin(*MALFORMED_VERDICTS), error_record).alias("fault"),
    )
    parsed = materialize(
        _classify_lines(lines, headers).withColumns(raw_values).select(*output_columns)
    )

    output = OutputFolder(spark, out_dir)
    output.table("archive_quarantine").publish(
        parsed.dropna(subset="fault").select("fault.*")
    )
    return output.table("archive").publish(parsed.dropna(subset="row").select("row.*"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's header and valid, blank, malformed and duplicate line counts."""
    lines = _read_archive_lines(spark, data_dir)
    headers = _parse_headers(lines)
    line_counts = (
        _classify_lines(lines, headers.drop("header"))
        .groupBy("file_id", "verdict", "line")
        .count()
    )

    def count_lines(*verdicts: str, occurrences: Column = col("count")) -> Column:
        return F.sum(when(col("verdict").isin(*verdicts), occurrences).otherwise(0))

    combined = line_counts.unionByName(
        headers.select("file_id", "header"), allowMissingColumns=True
    )
    return combined.groupBy("file_id").agg(
        F.max("header").alias("header"),
        count_lines(BLANK).alias("blank_lines"),
        count_lines(REPEATED_HEADER).alias("repeated_headers"),
        count_lines(*MALFORMED_VERDICTS).alias("malformed_lines"),
        count_lines(GOOD).alias("good_lines"),
        count_lines(GOOD, occurrences=col("count") - 1).alias("repeated_lines"),
    )


def csv_first_look(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Profile each CSV file's columns: row count, missing count, inferred type and first values.

    No schema is required. Reads the archived files, or the files at ``location``, in which case
    ``file_name`` is added. Only valid lines are profiled, so multiline records are not supported.
    """
    lines = (
        _read_file_lines(spark, location)
        if location
        else _read_archive_lines(spark, data_dir)
    )
    headers = _parse_headers(lines)
    valid_lines = _classify_lines(lines, headers.drop("header")).filter(
        col("verdict") == GOOD
    )
    column_keys = ["file_id", "position"]
    value = col("value")

    def group_by_column(df: DataFrame):
        cells = df.select(
            "file_id", "line_no", posexplode("fields").alias("position", "field")
        )
        return cells.withColumn("value", present(unquote(col("field")))).groupBy(
            *column_keys
        )

    def all_values_match(condition: Column) -> Column:
        return count_if(condition) == count(value)

    inferred_type = (
        when(count(value) == 0, "empty")
        .when(all_values_match(number(value) % 1 == 0), "integer")
        .when(all_values_match(number(value).isNotNull()), "double")
        .when(all_values_match(parse_boolean(value).isNotNull()), "boolean")
        .otherwise("text")
    )
    column_stats = group_by_column(valid_lines).agg(
        count("*").alias("rows"),
        count_if(value.isNull()).alias("gaps"),
        inferred_type.alias("kind"),
    )
    ordered_values = sort_array(collect_list(struct("line_no", value)))["value"]
    first_rows = top_per_key(valid_lines, ["file_id"], ["line_no"], PREVIEW_ROWS)
    previews = group_by_column(first_rows).agg(ordered_values.alias("top"))
    column_names = headers.select(
        "file_id", posexplode("header").alias("position", "column_name")
    )
    profile = column_names.join(
        column_stats.join(previews, column_keys), column_keys, "left"
    ).select(
        *column_keys,
        "column_name",
        zero_if_null("rows").alias("row_count"),
        zero_if_null("gaps").alias("missing_count"),
        coalesce("kind", lit("empty")).alias("value_type"),
        coalesce("top", array()).alias("first_values"),
    )
    files = lines.filter(col("line_no") == HEADER_LINE).select("file_id", "file_name")
    return profile.join(files, "file_id") if location else profile


def csv_export_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Export the saved careers as clean CSV to ``careers_export``, and read the files back.

    Stats are parsed as numbers and missing text becomes null; all other text is preserved exactly.
    """
    source = WorkingTable.find(spark, data_dir, careers, out_dir)
    text_columns = {
        name: present(name) for name in ("player", "college", "awards", "note")
    }
    export_df = (
        source.read()
        .select(*typed_columns(*SCHEMAS["saved_careers"].names))
        .withColumns(text_columns)
    )
    table = OutputFolder(spark, out_dir).table("careers_export")
    return table.publish(export_df, CSV, complete=source.complete).select(
        "entry_id",
        "draft_year",
        "player",
        "college",
        "pick",
        "career_av",
        "games_played",
        "yards_per_game",
        "opoy",
        "awards",
        "successful",
        "note",
    )


def _read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.withColumn("line", strip_bom("line"))


def _read_file_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as numbered lines, like ``csv_lines``. Large files are read in splits."""
    lines = spark.read.text(str(location)).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "order"
        ),
        strip_bom("value").alias("line"),
    )
    numbered = with_preceding_sums(lines, ["file_id"], ["order"], {"line_no": lit(1)})
    return numbered.withColumn("line_no", col("line_no") + HEADER_LINE).drop("order")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line; ``header`` and ``width`` are null if its quoting is invalid."""
    return (
        lines.filter(col("line_no") == HEADER_LINE)
        .select(
            "file_id",
            col("line").alias("header_line"),
            transform(split_raw_fields("line"), unquote).alias("header"),
        )
        .withColumn("width", array_size("header"))
    )


def _classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Classify the lines after the header, adding their raw ``fields`` and a ``verdict``."""
    verdict = (
        when(trim("line") == "", BLANK)
        .when(col("line") == col("header_line"), REPEATED_HEADER)
        .when(isnull("width"), NO_HEADER)
        .when(isnull("fields"), BAD_QUOTING)
        .when(size("fields") != col("width"), WRONG_WIDTH)
        .otherwise(GOOD)
    )
    data_lines = lines.filter(col("line_no") > HEADER_LINE).withColumn(
        "fields", split_raw_fields("line")
    )
    return lookup(data_lines, headers, ["file_id"]).withColumn("verdict", verdict)


def _parse(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return present(text)
    return parse_boolean(text) if data_type == BOOLEAN else number(text).cast(data_type)
