"""Reports on the latest catalog snapshot: the dashboard, charts, and artist, genre and audio feature summaries."""
