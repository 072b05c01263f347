"""Generic DataFrame operators with no publisher-specific logic."""
