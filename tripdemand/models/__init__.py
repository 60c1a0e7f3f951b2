"""Demand forecasting with MLlib: the dataset, five model families, tuning, selection, diagnostics and persistence."""
