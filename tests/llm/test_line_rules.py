"""Tests for line-level cleaning, using reference metrics and synthetic pages."""

from collections import Counter
from random import Random

from scoreframe.llm.jobs import line_quality
from scoreframe.llm.line_rules import clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeats) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeats),
        failed,
    )


def test_metrics_match_reference(spark, corpus_texts):
    long_text = prose(Random(1), 20_000)
    texts = [
        *corpus_texts.values(),
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "x\nx\n\n\nx",
        long_text * 2,
    ]
    actual = (
        clean_lines(documents(spark, texts)).select("doc_id", *METRIC_COLUMNS).collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, *compute_metrics(text)) for i, text in enumerate(texts)
    ]


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    body = prose(Random(2), 8, "\n")
    junk = [
        "Home | News | Sport | Contact",
        "We use cookies.",
        "no stop here",
        "BUY!!! NOW!!!",
    ]
    texts = [
        "\n".join([junk[0], body, "", *junk[1:]]),
        "\n".join([body, *junk * 4]),
        body,
    ]
    low_noise, high_noise, clean = (
        clean_lines(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (low_noise.clean_text, low_noise.kept) == (body + "\n", True)
    assert low_noise.removed_lines.asDict() == {
        "navigation": 1,
        "boilerplate": 1,
        "punctuation": 2,
    }
    assert (high_noise.base_failed, high_noise.kept) == (False, False)
    assert (clean.clean_text, clean.lost_share, clean.kept) == (body, 0, True)


def test_filter_agrees_with_quality_labels(spark, corpus_dir, corpus_rows):
    labels = {row["doc_id"]: row["quality"] for row in corpus_rows("labels")}
    rows = [
        row for row in line_quality(spark, corpus_dir).collect() if row.doc_id in labels
    ]
    assert all(row.kept for row in rows if labels[row.doc_id] and not row.base_failed)
    false_positive_flags = [row.kept for row in rows if not labels[row.doc_id]]
    assert sum(false_positive_flags) <= 0.05 * len(false_positive_flags)


def test_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "kept", "line"
    )
    actual = clean_lines(docs)
    assert [(row.kept, row.line) for row in actual.collect()] == [(False, "clash")] * 3
    assert "Exchange" not in get_executed_plan(
        actual
    ) and "Python" not in get_executed_plan(actual)
    assert clean_lines(documents(spark, [])).collect() == []
