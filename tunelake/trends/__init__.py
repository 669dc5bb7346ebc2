"""Trend reports over monthly snapshots: rankings, top gainers, track and artist time series, and volume metrics."""
