"""DataFrame transformations for the audit, plus skew-safe joins and windows shared with other packages."""
