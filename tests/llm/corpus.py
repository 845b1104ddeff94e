"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ten ra su vö ne ña do pi ex ul gro bha ze".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "Tabs\tand\x0bother\x0cspace, a no-break\xa0space and a \x00 byte.\r\n\r\n",
    "it's they'll I'M   spaced    out  \n\n\n 12345 ²³ ١٢٣",
    "日本語の文です。次の文です！ 😀👩‍👩‍👧 é \x1c\x1d\x85 ",
    "before <|endoftext|> after<|endoftext|><|endoftext|>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: Random, n_words: int = 10) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def prose(rng: Random, n_sentences: int, separator: str = " ") -> str:
    return separator.join(random_sentence(rng) for _ in range(n_sentences))


def mutate_words(rng: Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("clash") for name in (*names, "_salt", "_block")})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
