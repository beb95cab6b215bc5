"""Model forecasts and their diagnostics."""
