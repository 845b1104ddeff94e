"""Tests for column expressions, using literal inputs and careers with known results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from scoreframe.functions import keys, numbers, scorecards, text
from scoreframe.operators.columns import named
from tests.support import assert_same_rows


def evaluate(spark, column_fn, inputs, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    results = df.select(column_fn(*map(col, df.columns))).collect()
    return {value: result[0] for value, result in zip(inputs, results)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_numeric_strings(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = {
        "29.0": 29,
        "\xa0+7\t": 7,
        "1e3": 1000,
        "-.5": -0.5,
        "5.": 5,
        "0000000001": 1,
    }
    invalid_inputs = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "5d",
        "0x1",
        "1,234",
        "1e9",
        "1e999",
        ".",
        "1 2",
        "٣",
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, numbers.number, cases) == cases
    assert (
        evaluate(spark, lambda value: numbers.to_decimal(numbers.number(value)), cases)
        == cases
    )


def test_integer_parsing_truncates_toward_zero(spark):
    cases = {"2.9": 2, "-2.9": -2, "999999999": 999999999, "1000000000": None}
    assert evaluate(spark, numbers.whole, cases) == cases


def test_year_requires_exactly_four_digits(spark):
    cases = {
        "2013": True,
        "2013\n": False,
        " 2013": False,
        "2013*": False,
        "Career": False,
    }
    assert evaluate(spark, numbers.is_year, cases) == cases


def test_missing_value_markers_are_case_sensitive(spark):
    cases = {
        None: True,
        "\u3000": True,
        " N/A ": True,
        "NaN": True,
        "n/a": False,
        "0": False,
    }
    assert evaluate(spark, text.is_missing, cases) == cases


def test_rates_round_half_even_to_two_decimals(spark):
    cases = {
        (535, 200): 2.68,
        (533, 200): 2.66,
        (None, 5): 0,
        (3, 0): None,
        (3, None): None,
    }
    assert (
        evaluate(spark, numbers.rounded_rate, cases, "amount long, games long") == cases
    )


def test_estimated_seasons_round_half_even(spark):
    cases = {None: 0, 0: 0, 1: 1, 8: 1, 24: 2, 40: 2, 72: 4, 73: 5}
    assert evaluate(spark, scorecards.estimated_seasons, cases, "games long") == cases


def test_derives_player_ids_from_names(spark):
    # These names are fictional.
    cases = {
        "Marlow,Devin": ["Marlde00", "MarlDe00"],
        "O'Dale, T.J.": ["O'DaT00", "ODalTJ00"],
        "Devin Marlow Jr.": [None, "MarlDe00"],
        "Marlow": [None, None],
    }
    actual = evaluate(
        spark, lambda name: array(keys.literal_id(name), keys.guessed_id(name)), cases
    )
    assert actual == cases


# Inputs for ten careers: AV, games, receptions, yards, touchdowns, Pro Bowls and All-Pros.
# Expected: three rates, final label, strict label, performance score, success score, capped score.
KNOWN_CAREERS = {
    (29, 113, 244, 2239, 16, 0, 0): (
        2.16,
        19.81,
        0.14,
        False,
        False,
        16.688,
        123.7,
        69.0,
    ),
    (106, 178, 984, 12965, 83, 5, 3): (
        5.53,
        72.84,
        0.47,
        True,
        True,
        70.562,
        370.2,
        100.0,
    ),
    (None, None, None, None, None, 4, 4): (
        None,
        None,
        None,
        None,
        False,
        14.6667,
        92.0,
        20.0,
    ),
    (10, 60, 85, 1349, 13, 0, 0): (1.42, 22.48, 0.22, False, False, 15.234, 59.0, 40.0),
    (74, 171, 683, 8233, 38, 0, 0): (
        3.99,
        48.15,
        0.22,
        True,
        False,
        36.075,
        234.4,
        80.0,
    ),
    (6, 24, 53, 698, 4, 0, 0): (2.21, 29.08, 0.17, False, False, 17.294, 28.6, 18.0),
    (30, 83, 232, 3377, 20, 0, 0): (
        2.8,
        40.69,
        0.24,
        False,
        False,
        26.357,
        103.2,
        70.0,
    ),
    (97, 154, 974, 11274, 66, 6, 0): (
        6.32,
        73.21,
        0.43,
        True,
        True,
        67.328,
        305.1,
        90.0,
    ),
    (27, 114, 191, 3090, 18, 0, 0): (
        1.68,
        27.11,
        0.16,
        False,
        False,
        18.068,
        121.1,
        67.0,
    ),
    (13, 59, 110, 1559, 8, 0, 0): (1.86, 26.42, 0.14, False, False, 16.071, 63.1, 42.5),
}


def test_rates_labels_and_scores_of_known_careers(spark):
    input_columns = "career_av games_played receptions receiving_yards receiving_tds pro_bowls all_pros"
    missing_columns = ("opoy", "yard_seasons", "top_rank_seasons", "big_point_seasons")
    careers_df = (
        spark.createDataFrame(list(KNOWN_CAREERS), input_columns.split())
        .withColumns(dict.fromkeys(missing_columns, lit(0)))
        .withColumn("estimated_seasons", scorecards.estimated_seasons("games_played"))
    )
    scored_df = careers_df.select(
        *named(scorecards.per_game_rates()),
        scorecards.final_label(),
        scorecards.STRICT_LABEL.holds(),
        F.round(scorecards.performance_score(), 4),
        scorecards.score(scorecards.SUCCESS_TERMS),
        numbers.total(map(scorecards.score, scorecards.CAPPED_COMPONENTS.values())),
    )
    assert_same_rows(scored_df, KNOWN_CAREERS.values())


def test_maximum_capped_score_is_118(spark):
    terms = [term for terms in scorecards.CAPPED_COMPONENTS.values() for term in terms]
    assert (
        spark.range(1).select(scorecards.score(terms, lambda _: lit(1000))).first()[0]
        == 118
    )
