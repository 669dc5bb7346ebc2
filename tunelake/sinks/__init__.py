"""Output sinks: datasets at fixed lake paths, CSV exports and atomically replaced catalog tables."""
