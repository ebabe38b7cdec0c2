"""Models trained on historical feed data. Predictions are reported on held-out data."""
