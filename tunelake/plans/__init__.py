"""Lazy DataFrames shared across jobs: the wide table, credits, monthly readings and recommendation links."""
