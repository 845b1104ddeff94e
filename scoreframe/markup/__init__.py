"""Column expressions that parse the comments, tables and meta box of stored HTML pages."""
