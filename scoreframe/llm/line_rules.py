"""Line-level quality filtering: remove low-quality lines, then flag documents by the fraction removed.

All logic uses row-level Column expressions, so it needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from scoreframe.functions.arrays import bind_once
from scoreframe.functions.text import empty_if_null
from scoreframe.llm.texts import WORD_PATTERN, words

LineRule = Callable[[Column], Column]

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Sentence or clause punctuation: before whitespace, or anywhere in scripts written without spaces.
_PROSE_PUNCTUATION_PATTERN = r"""[.!?…,;:؟،।]["'”’»)\]]*+(?:\s|$)|[。！？，、]"""

# Link separators in menus and breadcrumbs, and labels of standalone navigation links.
_LINK_SEPARATOR_PATTERN = r" [|»›>•·] "
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log ?(?:in|out)",
    "sign (?:in|up|out)",
    "(?:next|previous) page",
    "back to top",
    "read more",
    "skip to (?:main )?content",
    "share this",
)

# Phrases in legal and technical notices. Lines longer than _MAX_BOILERPLATE_CHARS count as prose.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of (?:use|service)",
    "cookie policy",
    "uses? cookies",
    "enable javascript",
    "subscribe to our",
    "click here",
    "lorem ipsum",
)
_MAX_BOILERPLATE_CHARS = 200

# Maximum average link length in a menu line, including separators.
_MAX_LINK_CHARS = 30

# Maximum fraction of a line that may be symbols or repeated punctuation such as "!!".
_MAX_NOISE_RATIO = 0.15

# Size of the word n-grams used to measure repetition.
_NGRAM_SIZE = 3


def badly_punctuated(line: Column) -> Column:
    """Check whether a line lacks prose punctuation or has too many symbols or runs such as "!!"."""
    noise_chars = length(line) - length(
        regexp_replace(line, f"{SYMBOL_PATTERN}|[!?]{{2,}}+", "")
    )
    return ~line.rlike(_PROSE_PUNCTUATION_PATTERN) | (
        noise_chars > _MAX_NOISE_RATIO * length(line)
    )


def is_navigation(line: Column) -> Column:
    """Check whether a line is a menu of short links or a single common navigation label."""
    n_separators = regexp_count(line, lit(_LINK_SEPARATOR_PATTERN))
    is_menu = n_separators >= greatest(lit(2), length(line) / _MAX_LINK_CHARS)
    return is_menu | line.rlike(rf"(?iU)\A\W*+(?:{'|'.join(_NAVIGATION_LABELS)})\W*+\z")


def is_boilerplate(line: Column) -> Column:
    """Check whether a line is a short legal or technical notice."""
    return (length(line) <= _MAX_BOILERPLATE_CHARS) & line.rlike(
        f"(?i){'|'.join(_BOILERPLATE_PHRASES)}"
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    *,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove the lines of ``text`` that fail a rule and flag whether to keep each document.

    Returns one row per input row, regardless of its other columns. The following columns are
    added, replacing any input columns of the same name.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
      duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram) are computed
      on the original text.
    - ``base_failed``: the text has fewer than ``min_words`` or exceeds ``max_repeat_percent``.
    - ``clean_text``: the text without the failing lines. Blank lines never fail.
    - ``removed_lines``: line counts per rule, attributing each line to the first rule it fails.
    - ``lost_share``: the fraction of characters removed, excluding newlines.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty, so all counts are 0. A long text requires one sort of its
    n-grams. Thresholds are inclusive. Duplicate rows are preserved, and empty input returns no rows.
    """

    def build_report(text_words: Column, lines: Column) -> Column:
        failed_lines = F.filter(lines, lambda line: line.fault.isNotNull())
        passed_lines = F.filter(lines, lambda line: line.fault.isNull())
        lines_with_words = F.filter(lines.line, lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(text_words),
            "word_chars": _count_characters(text_words),
            "n_symbols": regexp_count(empty_if_null("text"), lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines_with_words)
            - size(array_distinct(lines_with_words)),
            "n_repeat_words": _count_repeated_words(text_words),
        }
        removed_counts = [
            (size(lines) - size(array_remove(lines.fault, name))).alias(name)
            for name in rules
        ]
        lost_share = _count_characters(failed_lines.line) / greatest(
            _count_characters(lines.line), lit(1)
        )
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            array_join(passed_lines.line, "\n").alias("clean_text"),
            struct(*removed_counts).alias("removed_lines"),
            lost_share.alias("lost_share"),
        )

    def apply_rules(line: Column) -> Column:
        failed_rule = coalesce(
            *[when(rule(line), name) for name, rule in rules.items()]
        )
        return struct(
            line.alias("line"),
            when(line.rlike(WORD_PATTERN), failed_rule).alias("fault"),
        )

    all_lines = transform(split(empty_if_null("text"), "\n"), apply_rules)
    report = bind_once(
        words(col("text")),
        lambda tokens: bind_once(all_lines, lambda x: build_report(tokens, x)),
    )
    # A generator stops the optimiser from inlining the whole report into a filter on ``kept``.
    report_df = docs.withColumn("_report", explode(array(report)))
    fields = report_df.schema["_report"].dataType.names
    metrics_df = report_df.withColumns({name: col("_report")[name] for name in fields})
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("lost_share") <= max_lost_share),
    }
    return metrics_df.drop("_report").withColumns(flags)


def _count_characters(texts: Column) -> Column:
    return length(array_join(texts, ""))


def _count_repeated_words(text_words: Column) -> Column:
    """Count word positions covered by repeated n-grams, sorting to make duplicates adjacent."""
    ngram_count = size(text_words) - (_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *[text_words[start + offset] for offset in range(_NGRAM_SIZE)]
        )
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram.window == prev_ngram.window) | (
                ngram.window == next_ngram.window
            )

        starts = F.filter(sorted_ngrams, is_duplicate).start
        positions = transform(
            starts, lambda start: sequence(start, start + _NGRAM_SIZE - 1)
        )
        return size(array_distinct(flatten(positions)))

    ngrams = sort_array(transform(sequence(lit(0), ngram_count - 1), build_ngram))
    return when(ngram_count > 1, bind_once(ngrams, count_covered_positions)).otherwise(
        0
    )
