"""Tests for sentence span deduplication against a sequential reference implementation."""

from collections import Counter
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from scoreframe.llm.repeated_spans import remove_repeated_spans, split_sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_sentence,
    with_conflicting_columns,
)


def surviving_words(texts):
    def meets_min_length(span):
        n_words = sum(map(len, span))
        return n_words >= 30 or (n_words >= 20 and len(span) >= 3)

    seen = set()
    for text in texts:
        sentences = split_sentences(text or "")
        sentence_words, spans, removed_indices = (
            [sentence.split() for sentence in sentences],
            set(),
            set(),
        )
        for boundary in range(len(sentence_words) + 1):
            forward_spans = (
                (boundary, end) for end in range(boundary, len(sentence_words) + 1)
            )
            backward_spans = ((start, boundary) for start in range(boundary, -1, -1))
            for candidates in (forward_spans, backward_spans):
                spans.add(
                    next(
                        (
                            span
                            for span in candidates
                            if meets_min_length(sentence_words[slice(*span)])
                        ),
                        None,
                    )
                )
        for span in sorted(spans - {None}):
            words = tuple(
                word for sentence in sentence_words[slice(*span)] for word in sentence
            )
            removed_indices |= set(range(*span)) if words in seen else set()
            seen.add(words)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ).split()


@given(st.text(alphabet='ab .!"\n。\t'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_deduplication_matches_sequential_reference(
    spark, corpus_texts, like_large_data
):
    texts = [*corpus_texts.values(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    actual = remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.text or "").split() for row in actual] == list(surviving_words(texts))
    assert all(row.text == texts[row.doc_id] for row in actual if not row.removed_words)
    assert sum(row.removed_words > 0 for row in actual) > 50


def test_keeps_duplicate_passage_only_in_first_document(spark):
    rng = Random(7)
    passage = f"{random_sentence(rng, 45)} {random_sentence(rng, 9)} Yes."
    contexts = [(prose(rng, 3), prose(rng, 3)) for _ in range(300)]
    texts = [f"{prefix} {passage}\n{suffix}" for prefix, suffix in contexts]
    actual = remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [texts[0], *map("\n".join, contexts[1:])]
    assert {row[2:] for row in actual[1:]} == {(3, 55)}


def test_removes_mid_sentence_duplicate_after_first_comma(spark):
    rng = Random(18)
    clauses = [random_sentence(rng)[:-1] for _ in range(6)]
    prefixes = [random_sentence(rng)[:-1] for _ in range(2)]
    texts = [f"{prefix} {', '.join(clauses)}." for prefix in prefixes]
    actual = remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [texts[0], f"{prefixes[1]} {clauses[0]},"]


def test_detects_fifty_word_duplicates_without_punctuation(spark):
    rng = Random(19)

    def make_unpunctuated_text(n_words):
        return random_sentence(rng, n_words)[:-1].lower()

    passages = [make_unpunctuated_text(50) for _ in range(200)] * 2
    contexts = [
        (
            make_unpunctuated_text(rng.randint(1, 40)),
            make_unpunctuated_text(rng.randint(1, 40)),
        )
        for _ in passages
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    actual = remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual[:200]] == texts[:200]
    for row, (prefix, suffix) in zip(actual[200:], contexts[200:]):
        assert (
            row.removed_words >= 30
            and row.text.startswith(prefix)
            and row.text.endswith(suffix)
        )


def test_handles_edge_case_rows(spark):
    text = prose(Random(8), 5)
    long_text = prose(Random(9), 10_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, f"{long_text} {long_text}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_words", "_cut", "span_no"
    )
    actual = (
        remove_repeated_spans(docs_df).select("doc_id", "text", "span_no").collect()
    )
    expected = [(1, text), (1, text), (2, ""), (None, text), (3, None), (4, long_text)]
    assert Counter(map(tuple, actual)) == Counter((*row, "clash") for row in expected)
    assert remove_repeated_spans(documents(spark, [])).collect() == []
