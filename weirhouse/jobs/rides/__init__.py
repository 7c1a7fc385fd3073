"""Taxi trip pipeline: raw messages, refined files, a star schema, revenue models and data tests."""
