"""Trend, factor, forecasting and classification models fitted to the collected data."""
