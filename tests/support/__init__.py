"""Test data builders, assertion helpers and pure-Python reference implementations of the jobs."""
