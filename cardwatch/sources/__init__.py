"""Readers and landing steps for the raw inputs: topic records, watchlist files, customer records."""
