"""Jobs that monitor data collection: gaps, outages, stale or changing sources, and volume."""
