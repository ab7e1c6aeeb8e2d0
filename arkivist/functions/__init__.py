"""Column expressions: paths, text, dates and message rendering."""
