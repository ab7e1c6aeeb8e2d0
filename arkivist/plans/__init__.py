"""Whole jobs and per-question entry points taking (spark, root)."""
