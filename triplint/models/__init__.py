"""Iterative algorithms and machine learning models for data quality analysis."""
