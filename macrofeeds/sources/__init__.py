"""Data sources: input tables, directories of saved files, and the network."""
