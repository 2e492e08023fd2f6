"""Prediction and clustering models trained on the cleaned feeds."""
