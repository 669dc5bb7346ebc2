"""Data quality audits of source data and join output: missing values, rule violations, dropped credits, duplicates."""
