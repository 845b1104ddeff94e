"""Column expressions: text, numbers, page keys, honours and scorecards."""
