"""Tests for the subword quality classifier, including its held-out accuracy."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreframe.llm.jobs import quality_scores
from scoreframe.llm.quality_model import fit_quality_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifies_held_out_documents_of_both_classes(spark, data_root, scale):
    labels = pq.read_table(data_root / scale / "labels.parquet").to_pylist()
    scored_by_id = {
        row.doc_id: row
        for row in quality_scores(spark, str(data_root / scale)).collect()
    }
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        rows = [
            scored_by_id[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        assert np.mean([row.predicted == label for row in rows if row.held_out]) > 0.95


def test_scores_match_softmax_of_mean_embedding(spark):
    rng = Random(13)
    texts = [prose(rng, 3) for _ in range(20)] + [f"$$$ {i} ###" for i in range(20)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 20_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, "x")]), "score", "label"
    )
    labels = [(i, int(not 20 <= i < 40)) for i in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(texts) + 2
    for row in scored_rows:
        feature_ids, weights = model.subwords.features(
            pa.array([row.text or ""])
        ).shares()
        exp_logits = np.exp(
            weights @ model.embeddings[feature_ids] @ model.output + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
    refit_model = fit_quality_model(
        docs_df.repartition(3), spark.createDataFrame(labels[::-1], LABEL_SCHEMA)
    )
    assert np.array_equal(refit_model.embeddings, model.embeddings)


def test_score_is_one_half_without_training_examples(spark):
    docs_df = documents(spark, ["some text"])
    labels_df = spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    assert (
        fit_quality_model(docs_df, labels_df, max_bytes=3).score(docs_df).first().score
        == 0.5
    )
    empty_df = documents(spark, [])
    assert fit_quality_model(empty_df, labels_df).score(empty_df).collect() == []
