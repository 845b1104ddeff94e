"""Convert raw documents to token ids: filter, deduplicate documents and substrings, mix, tokenize.

Every stage accepts nulls in any column and texts of any length, drops columns outside the document
schema, and returns an empty table for empty input. Ties are broken by the lowest document id.

Run it with ``spark-submit corpus_pipeline.py TABLES OUT``, or call ``run``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, length, lit, sha2, size

from scoreframe.llm import byte_bpe
from scoreframe.llm.jobs import (
    TRAINING_RANKS,
    read_corpus,
    get_tokenizer_path,
    training_mix,
)
from scoreframe.llm.line_rules import clean_lines
from scoreframe.llm.near_duplicates import find_near_duplicates
from scoreframe.llm.repeated_spans import remove_repeated_spans
from scoreframe.session import get_session
from scoreframe.sources.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and remove their failing lines.

    Documents with null or empty text are dropped. Duplicate rows are evaluated independently.
    """
    valid_df = clean_lines(_select_document_columns(docs)).filter("kept")
    return _select_document_columns(valid_df.withColumn("text", col("clean_text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null ids are dropped."""
    retained_ids_df = find_near_duplicates(docs).filter("kept").select("doc_id")
    return (
        _select_document_columns(docs)
        .join(retained_ids_df, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier and drop documents that become empty as a result.

    Text that was already null or empty is unchanged, and duplicate rows get the same removals.
    """
    deduped_df = remove_repeated_spans(_select_document_columns(docs))
    return _select_document_columns(
        deduped_df.filter((col("removed_words") == 0) | (col("text") != ""))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as many times as the training mix samples it, keeping its id.

    Texts are never truncated: the document at the end of a source's quota is included if at least
    half of it is sampled. Documents with no words or no id are excluded; duplicate rows count once.
    """
    sampled_df = training_mix(docs).documents.filter(col("taken") > 0)
    n_copies = F.round(col("taken") / col("size")).cast("int")
    joined_df = _select_document_columns(docs).join(
        sampled_df.select("doc_id", n_copies.alias("copies")), "doc_id"
    )
    deduped_df = joined_df.dropDuplicates(["doc_id"])
    return _select_document_columns(
        deduped_df.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a checksum of the decoded bytes.

    Null or empty text yields no ids. Duplicate rows, such as those from mixing, are each encoded.
    """
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(TRAINING_RANKS))
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select the document columns, recomputing ``n_chars`` from the current text."""
    n_chars = length("text").cast("bigint")
    return df.select("doc_id", "text", "lang", "source", n_chars.alias("n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.out)
