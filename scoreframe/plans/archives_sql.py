"""Reference SQL for the export job in ``archives``."""

from scoreframe.functions.sql_terms import number, null_if_missing, whole

EXPORTED_CAREERS = f"""
SELECT entry_id, draft_year, {null_if_missing("player")} AS player, {null_if_missing("college")} AS college, pick,
    {whole("career_av")} AS career_av, {whole("games_played")} AS games_played,
    {number("yards_per_game")} AS yards_per_game, opoy, {null_if_missing("awards")} AS awards, successful,
    {null_if_missing("note")} AS note
FROM saved_careers
"""
