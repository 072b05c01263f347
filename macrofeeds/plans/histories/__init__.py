"""Analyses of the stored histories of levels, forecasts and index readings."""
