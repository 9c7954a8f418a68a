"""Schema drift detection and readiness checks for folders of trip files, using only Parquet footers."""
