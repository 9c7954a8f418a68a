"""Utilities for the Spark session, file system access and the shared working folder."""
