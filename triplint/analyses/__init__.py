"""Follow-up reports that explain where flagged trips come from and what the row-level rules miss."""
