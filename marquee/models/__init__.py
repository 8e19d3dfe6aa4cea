"""Forecasting, prediction and clustering models trained on the snapshot history, using Spark ML where available."""
