"""Spark jobs that turn stored draft and player pages into enriched, scored receiver rosters."""

__version__ = "0.2.0"
