"""Reusable DataFrame operators: cleaning, aggregation, history, ranking, sampling, encoding, models."""
