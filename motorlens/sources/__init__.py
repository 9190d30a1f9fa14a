"""Readers for the sales tables, lookups, CSV files and dealer extracts."""
