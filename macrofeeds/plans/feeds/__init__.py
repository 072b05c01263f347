"""Collection jobs, each of which transforms one feed's captures into published outputs."""
