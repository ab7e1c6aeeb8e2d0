"""Readers for the archive tables, XML dumps, file listings and reports."""
