"""Jobs that extract non-table text from stored player pages: comments, meta box and honours.

``players`` restricts a job to the pages of the given player ids; by default all pages are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)

from scoreframe.functions import honours, status
from scoreframe.functions.arrays import bind_once
from scoreframe.functions.text import trim
from scoreframe.markup.comments import MARKERS, comments, find_honours_comment
from scoreframe.markup.document import parse_document
from scoreframe.markup.meta import (
    extract_label_values,
    get_text_after_line,
    join_trimmed_text,
)
from scoreframe.markup.scanner import META_NODES, META_PIECES
from scoreframe.operators.columns import explode_records
from scoreframe.operators.page_readers import extract_labelled_stats, extract_meta_text
from scoreframe.sources.formats import TEXT
from scoreframe.sources.inputs import read_pages
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize

PREVIEW_CHARS = 1500
PREVIEW_COMMENTS = 5

# Keys of MARKERS used by comment_marker_search.
SEARCHES = ("season", "career", "totals", "value", "honours")


def comment_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    players: Sequence[str] = (),
) -> DataFrame:
    """Return the full text of every HTML comment on each page.

    Writes ``comment_dump`` as text files with one block per page, for manual inspection.
    """
    texts = transform(comments(), trim).alias("texts")
    pages = materialize(
        read_pages(spark, data_dir, players).select("fetch_id", "url", texts)
    )

    def format_comment(text: Column, index: Column) -> Column:
        return format_string(
            "--- Comment %d ---\n%s\n--- End Comment ---", index + 1, text
        )

    heading = format_string("=== Fetch %d: %s ===", "fetch_id", "url")
    block = concat_ws("\n", heading, transform("texts", format_comment))
    OutputFolder(spark, out_dir).table("comment_dump").publish(
        pages.select(block.alias("value")), TEXT
    )
    exploded_df = pages.select("fetch_id", posexplode("texts").alias("index", "text"))
    return exploded_df.select(
        "fetch_id", (col("index") + 1).alias("comment_no"), "text"
    )


def comment_summary(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Count each page's comments and those containing a table, and preview the first few."""
    table_comments = F.filter("comments", lambda text: text.contains("<table"))
    return (
        read_pages(spark, data_dir, players)
        .withColumn("comments", comments())
        .select(
            "fetch_id",
            size("comments").cast("bigint").alias("comment_count"),
            size(table_comments).cast("bigint").alias("with_table"),
            transform(F.slice("comments", 1, PREVIEW_COMMENTS), _preview).alias(
                "previews"
            ),
        )
    )


def comment_marker_search(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Find the comments matching each marker and flag the first match per page and marker."""

    def find_matches(comment_array: Column, marker: str) -> Column:
        return transform(
            F.filter(comment_array, lambda comment: MARKERS[marker](comment["text"])),
            lambda comment, index: struct(
                comment["number"].alias("comment_no"),
                lit(marker).alias("search"),
                (index == 0).alias("is_first"),
                _preview(comment["text"]).alias("preview"),
            ),
        )

    numbered_comments = transform(
        comments(),
        lambda text, index: struct((index + 1).alias("number"), text.alias("text")),
    )
    matches = bind_once(
        numbered_comments,
        lambda arr: concat(*[find_matches(arr, name) for name in SEARCHES]),
    )
    return read_pages(spark, data_dir, players).select("fetch_id", inline(matches))


def meta_label_facts(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract label/value pairs from the meta box lines that have a bold label."""
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", parse_document(meta=META_NODES))
        .select("fetch_id", posexplode(extract_label_values(col("doc")[META_NODES])))
        .select("fetch_id", (col("pos") + 1).alias("p_no"), "col.label", "col.value")
        .dropna(subset="label")
    )


def meta_pattern_facts(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract ``AV:`` and ``G:`` from the meta box text, noting the reason if neither is found."""
    meta_nodes = col("doc")[META_NODES]
    note = (
        when(isnotnull("doc.error"), col("doc.error"))
        .when(meta_nodes.isNull(), status.NO_META_BOX)
        .when(isnull("career_av") & isnull("games_played"), status.NO_DATA_IN_META)
        .otherwise(status.SUCCESS)
    )
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", parse_document(meta=META_NODES))
        .withColumn("text", join_trimmed_text(meta_nodes, "\n"))
        .withColumns(extract_labelled_stats(col("text")))
        .select(
            "fetch_id",
            "career_av",
            "games_played",
            note.alias("note"),
            get_text_after_line(meta_nodes, containing="G", but_not="GS").alias(
                "sibling_text"
            ),
        )
    )


def honours_three_readings(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Compare each page's honours counts under the strict, case-insensitive and loose rules.

    Only the loose rule falls back to the meta box when no comment lists honours.
    """
    comment = col("comment")
    meta_text = col("box")
    comment_source = when(comment.isNotNull(), "comment")

    def build_record(
        name: str, rule: honours.Reading, source: Column, text: Column
    ) -> dict:
        return {
            "reading": lit(name),
            "source": source.otherwise("none"),
            **rule.honours(text),
        }

    records = [
        build_record("strict", honours.STRICT, comment_source, comment),
        build_record("lower", honours.CASE_BLIND, comment_source, comment),
        build_record(
            "loose",
            honours.LOOSE,
            comment_source.when(meta_text.isNotNull(), "meta"),
            coalesce(comment, meta_text),
        ),
    ]
    return (
        read_pages(spark, data_dir, players)
        .withColumn("comment", find_honours_comment())
        .withColumn(
            "doc", parse_document(when(comment.isNull(), col("html")), meta=META_PIECES)
        )
        .withColumn("box", extract_meta_text(col("doc")))
        .select("fetch_id", explode_records(records))
    )


def _preview(text: Column) -> Column:
    return substring(trim(text), 1, PREVIEW_CHARS)
