"""Data quality checks. Findings are returned as rows; checks never raise on bad data."""
