"""Aligned price and news time series, and metrics for the effect of sentiment on prices."""
