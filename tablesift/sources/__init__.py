"""Readers for source tables, dictionary tables, listings, logs and reports."""
