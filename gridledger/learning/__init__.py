"""Models trained on historical market data, each stored with its evaluation metrics."""
