"""Operators of a training-data pipeline: near duplicates, quality, toxicity,
tokenizing, mixing, personal data, URL rules and vector search."""
