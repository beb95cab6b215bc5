"""Rule-based forecasts and their underlying slot and profile tables."""
