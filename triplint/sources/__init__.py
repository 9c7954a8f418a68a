"""Readers for trips, Parquet footers and lookup tables."""
