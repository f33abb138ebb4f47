"""Sentiment model validation and other models trained on news articles."""
