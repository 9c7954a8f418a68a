"""Writers for reports, flagged rows and incrementally updated tables."""
