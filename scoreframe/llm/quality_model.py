"""A fastText-style text classifier based on averaged subword embeddings.

A document is represented by the mean embedding of its words, word bigrams and character n-grams,
all hashed into one embedding table; a softmax layer maps that mean to class probabilities. See
Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from scoreframe.llm.batches import EncodedWords, rebatch_by_bytes, mix64, window_hashes
from scoreframe.llm.texts import select_id_and_text, sanitize_utf8

_NUM_CLASSES = 2


@dataclass(frozen=True)
class BatchFeatures:
    """Hashed features for a batch of texts, as row indices into the embedding table.

    Distinct word ``word_of[i]`` maps to row ``word_rows[i]``, and text ``pair_text[i]`` has a bigram
    at row ``pair_rows[i]``. ``word_text`` holds the text index of each word occurrence in ``words``.
    """

    words: EncodedWords
    word_text: np.ndarray
    word_of: np.ndarray
    word_rows: np.ndarray
    pair_text: np.ndarray
    pair_rows: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per embedding row) over the features of each text."""
        n_texts = len(self.words.counts)
        word_totals = np.bincount(
            self.word_of, values[self.word_rows], len(self.words.distinct)
        )
        text_totals = np.bincount(
            self.word_text, word_totals[self.words.codes], n_texts
        )
        return text_totals + np.bincount(
            self.pair_text, values[self.pair_rows], n_texts
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct embedding rows and their weights in the mean embedding."""
        frequency = np.bincount(self.words.codes, minlength=len(self.words.distinct))
        counts = np.concatenate([frequency[self.word_of], np.ones(len(self.pair_rows))])
        rows, inverse = np.unique(
            np.append(self.word_rows, self.pair_rows), return_inverse=True
        )
        weights = np.bincount(inverse, counts, len(rows)) / max(counts.sum(), 1)
        return rows.astype(np.int32), weights.astype(np.float32)


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the number of hash buckets and the character n-gram sizes."""

    n_rows: int = 1 << 18
    gram_sizes: tuple[int, ...] = (3, 4)

    def features(self, texts: pa.Array) -> BatchFeatures:
        """Extract hashed features, computing character n-grams once per distinct word."""
        words = EncodedWords.of(texts)
        hashes = words.distinct_hashes()
        # Pad each word with spaces so that n-grams capture word boundaries.
        padded = b"".join(b" %b " % word for word in words.distinct).decode()
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        char_to_word = (np.cumsum(code_points == ord(" ")) - 1) // 2
        word_indices = [np.arange(len(hashes))]
        feature_hashes = [hashes]
        for size in self.gram_sizes:
            ngram_hashes = window_hashes(code_points, size)
            ngram_to_word = char_to_word[: len(ngram_hashes)]
            is_within_word = ngram_to_word == char_to_word[size - 1 :]
            word_indices.append(ngram_to_word[is_within_word])
            feature_hashes.append(ngram_hashes[is_within_word])
        word_to_text = np.repeat(np.arange(len(texts)), words.counts)
        is_bigram = word_to_text[1:] == word_to_text[:-1]
        # Hash each bigram by the difference of its word hashes. All doubled words then share one
        # embedding, so repetition is detected even for words not seen in training.
        bigram_hashes = mix64(np.diff(hashes[words.codes]))[is_bigram]
        return BatchFeatures(
            words,
            word_to_text,
            np.concatenate(word_indices),
            (np.concatenate(feature_hashes) % self.n_rows).astype(np.int64),
            word_to_text[1:][is_bigram],
            (bigram_hashes % self.n_rows).astype(np.int64),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: feature ``embeddings``, ``output`` layer weights and ``bias``."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from ``text`` alone.

        Preserves all rows, including duplicates, and all columns, but overwrites an existing
        ``score``. Empty input returns no rows. A text that is null or has no words is scored from
        the bias alone, and long texts are not truncated. Does not shuffle.
        """
        subwords, bias = self.subwords, self.bias
        # The output layer is linear, so apply it once to the embeddings instead of to every mean.
        feature_logits = docs.sparkSession.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )

        def predict_proba(texts: pa.Array) -> np.ndarray:
            features = subwords.features(texts)
            n_features = np.maximum(
                features.totals(np.broadcast_to(1.0, subwords.n_rows)), 1
            )
            logits = np.stack(
                [features.totals(row) / n_features for row in feature_logits.value],
                axis=1,
            )
            return _softmax(logits + bias)[:, 1]

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sub_batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [[], *(predict_proba(batch["text"]) for batch in sub_batches)]
                    )
                )

        return docs.withColumn("score", score_texts(sanitize_utf8("text")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 5000,
    max_bytes: int = 32 << 20,
    subwords: SubwordConfig = SubwordConfig(),
    dimensions: int = 8,
    steps: int = 10_000,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train with SGD to predict ``labels`` (``doc_id``, ``label`` 0 or 1) from ``text``.

    Trains on a random sample of untruncated labelled texts, capped at ``max_rows`` rows and
    ``max_bytes`` in total, for as many epochs as are needed to reach ``steps`` updates. Other label
    values and null ids are ignored, documents are deduplicated by id, and conflicting labels
    resolve to 1. With no labelled text, every score is 0.5. Training is deterministic for a given
    input and ``seed``.
    """
    texts, targets = _sample_training_data(docs, labels, max_rows, max_bytes, seed)
    examples = [subwords.features(texts[i : i + 1]).shares() for i in range(len(texts))]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((subwords.n_rows, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, _NUM_CLASSES)).astype(
        np.float32
    )
    bias = np.zeros(_NUM_CLASSES, np.float32)
    epochs = math.ceil(steps / max(len(examples), 1))
    training_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(training_order):
        lr = learning_rate * (1 - step / len(training_order))
        rows, weights = examples[index]
        vectors = embeddings.take(rows, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output + bias)
        error[targets[index]] -= 1
        # Scale the update so that the change in the mean embedding is independent of text length.
        embeddings[rows] = vectors - np.outer(
            weights / (weights @ weights), lr * (output @ error)
        )
        output -= lr * np.outer(mean, error)
        bias -= lr * error
    return QualityModel(subwords, embeddings, output, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[pa.Array, list[int]]:
    """Sample labelled documents by id and size, so that only the selected texts are shuffled."""
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    texts = select_id_and_text(docs)
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    labelled = sizes.join(
        labels_by_doc.agg(F.max("label").cast("int").alias("label")), "doc_id"
    )
    candidates = labelled.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_labels, remaining_bytes = {}, max_bytes
    for doc_id, size, label in candidates.collect():
        if size <= remaining_bytes:
            sampled_labels[doc_id], remaining_bytes = label, remaining_bytes - size
    ids = pa.table({"doc_id": pa.array(list(sampled_labels), pa.int64())})
    sample = texts.join(broadcast(docs.sparkSession.createDataFrame(ids)), "doc_id")
    table = (
        sample.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["text"].combine_chunks(), [
        sampled_labels[key] for key in table["doc_id"].to_pylist()
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
