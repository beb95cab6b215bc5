"""Backtests: forecasts of historical periods, evaluated against actuals."""
