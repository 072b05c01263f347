"""Output sinks: incremental tables, human-readable exports and rejected records."""
