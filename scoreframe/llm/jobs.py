"""Jobs that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from scoreframe.llm import byte_bpe
from scoreframe.llm.chats import format_chats
from scoreframe.llm.line_rules import clean_lines
from scoreframe.llm.main_text import extract_main_text
from scoreframe.llm.minhash import SimilarityConfig
from scoreframe.llm.mixing import CorpusMix, cyclic_weights, mix_sources
from scoreframe.llm.near_duplicates import find_near_duplicates
from scoreframe.llm.prefix_forest import nearest_by_inner_product
from scoreframe.llm.quality_model import fit_quality_model
from scoreframe.llm.repeated_spans import remove_repeated_spans
from scoreframe.llm.token_counts import count_tokens
from scoreframe.sources.files import Folder
from scoreframe.sources.inputs import resolve_table_location

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_RANKS = "byte_bpe_multi_50k.tiktoken"

# A table with fewer bytes per core than this is likely one row group, which one task would read.
_BYTES_PER_CORE = 2 << 20


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning by its first column if too small to split."""
    path = resolve_table_location(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = Folder(spark, path).size() < cores * _BYTES_PER_CORE
    return df.repartition(cores, df[0]) if is_small else df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), total_share=1.5, max_epochs=2)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, removing menus, adverts and other boilerplate."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that appear earlier in the corpus."""
    return remove_repeated_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context length ``limit``."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it is kept after line filtering."""
    cleaned = clean_lines(read_corpus(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return cleaned.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_share"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path(TRAINING_RANKS, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, cutoff: float = 0.3
) -> DataFrame:
    """Train a text quality model on 80% of the labels and score every document."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    model = fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= cutoff).cast("int")
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    mix = training_mix(read_corpus(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` inner products for each embedding whose id is a multiple of ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors, vectors.filter(col("vec_id") % every == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
