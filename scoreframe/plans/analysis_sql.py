"""Reference SQL for the exact (non-approximate) jobs in ``analysis``."""

from scoreframe.functions.sql_terms import number
from scoreframe.functions.sql_terms import number_or_zero as figure
from scoreframe.sources.schemas import TRAIT_COLUMNS

LABEL_AGREEMENT = f"""
SELECT coalesce(successful::VARCHAR, 'unknown') AS saved_label,
    ({figure("rec_per_game")} >= 5)::INT + ({figure("yards_per_game")} >= 65)::INT
        + ({figure("td_per_game")} >= 0.4)::INT >= 2 AS strict_label,
    ({figure("career_av")} >= 40)::INT + ({figure("games_played")} >= 65)::INT
        + ({figure("pro_bowls")} >= 2)::INT + ({figure("all_pros")} >= 1)::INT
        + (round_even({figure("games_played")} / 16, 0) >= 5)::INT >= 2 AS career_label,
    count(*) AS entries, count(*) / sum(count(*)) OVER () AS share
FROM saved_careers GROUP BY saved_label, strict_label, career_label
"""

LABEL_THRESHOLD_SWEEP = f"""
WITH careers AS (
    SELECT {number("rec_per_game")} AS rec, {number("yards_per_game")} AS yards,
        {number("td_per_game")} AS td,
        {figure("career_av")} >= 40 OR {figure("pro_bowls")} >= 2 AS proven
    FROM saved_careers WHERE rec + yards + td IS NOT NULL),
rules AS (
    SELECT [4.5, 5.0][1 + n % 2]::DOUBLE AS rec_mark, [55, 65][1 + n // 2 % 2]::DOUBLE
        AS yards_mark, [0.3, 0.4][1 + n // 4 % 2]::DOUBLE AS td_mark, (1 + n // 8)::INT AS min_hits
    FROM range(24) AS numbers(n))
SELECT rec_mark, yards_mark, td_mark, min_hits, count(proven) AS passed,
    count(*) FILTER (proven) AS passed_proven, passed_proven / nullif(passed, 0) AS rule_precision,
    passed_proven / nullif((SELECT count(*) FROM careers WHERE proven), 0) AS rule_recall
FROM rules LEFT JOIN careers
    ON (rec >= rec_mark)::INT + (yards >= yards_mark)::INT + (td >= td_mark)::INT >= min_hits
GROUP BY rec_mark, yards_mark, td_mark, min_hits
"""

_DIMENSIONS = {
    "draft_year": "draft_year",
    "college": "college",
    "team": "team",
    "pick_band": "ceil(pick / 32)::BIGINT",
    "all": "'all'",
}
SUCCESS_RATE_BREAKDOWN = "UNION ALL".join(f"""
SELECT '{name}' AS dimension, coalesce({value}::VARCHAR, '(none)') AS group_value,
    count(*) AS entries, count(successful) AS labelled, count(*) FILTER (successful) AS successes,
    successes / nullif(labelled, 0) AS success_rate, avg({number("career_av")}) AS mean_av
FROM saved_careers GROUP BY group_value
""" for name, value in _DIMENSIONS.items())

VALUE_OVER_DRAFT_SLOT = f"""
WITH careers AS (
    SELECT entry_id, draft_year, pick::BIGINT AS pick, {number("career_av")} AS av
    FROM saved_careers WHERE pick IS NOT NULL AND av IS NOT NULL)
SELECT entry_id, av AS career_av, count(*) OVER others AS peers,
    avg(av) OVER others AS expected_av, av - expected_av AS surplus_av
FROM careers
WINDOW others AS (PARTITION BY draft_year ORDER BY pick
    RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)
"""

_MEASURES = f"""
WITH measures AS (
    SELECT * FROM (
        SELECT entry_id, draft_year, pick, successful, unnest({list(TRAIT_COLUMNS)}) AS trait,
            unnest([{", ".join(TRAIT_COLUMNS)}]::DOUBLE[]) AS measure
        FROM saved_careers JOIN prospects USING (entry_id))
    WHERE isfinite(measure))
"""

TRAIT_CORRELATIONS = f"""{_MEASURES},
residuals AS (
    SELECT *, successful::INT AS success,
        measure - regr_slope(measure, pick) OVER per_trait * pick AS measure_left,
        success - regr_slope(success, pick) OVER per_trait * pick AS success_left
    FROM measures WHERE pick IS NOT NULL AND successful IS NOT NULL
    WINDOW per_trait AS (PARTITION BY trait)),
partials AS (
    SELECT trait, corr(measure_left, success_left) AS beyond_pick
    FROM residuals WHERE isfinite(measure_left) GROUP BY trait
    HAVING least(var_pop(measure_left), var_pop(success_left)) > 1e-18)
SELECT trait, count(measure) AS entries, avg(measure) FILTER (successful) AS mean_successful,
    avg(measure) FILTER (NOT successful) AS mean_other,
    nullif(corr(measure, success), 'NaN'::DOUBLE) AS correlation, beyond_pick
FROM (SELECT unnest({list(TRAIT_COLUMNS)}) AS trait)
LEFT JOIN residuals USING (trait) LEFT JOIN partials USING (trait)
GROUP BY trait, beyond_pick
"""

CURRENT_CLASS_PERCENTILES = f"""{_MEASURES},
counted AS (
    SELECT *, draft_year < 2025 AND successful AS yardstick,
        count(*) FILTER (yardstick) OVER (PARTITION BY trait) AS compared_with,
        count(*) FILTER (yardstick) OVER (PARTITION BY trait ORDER BY measure) AS up_to,
        count(*) FILTER (yardstick) OVER (PARTITION BY trait, measure) AS equal
    FROM measures)
SELECT entry_id, trait, measure, compared_with,
    100 * (up_to - equal / 2) / nullif(compared_with, 0) AS percentile
FROM counted WHERE draft_year = 2025
"""
