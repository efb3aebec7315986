"""Data quality checks for each pipeline stage: raw files, raw records and staged tables."""
