"""Spark MLlib models trained on historical data, with actuals reported alongside predictions."""
