"""Analyses of the artist recommendation graph and the artist collaboration graph."""
