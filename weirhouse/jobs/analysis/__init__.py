"""Exploratory analysis: profiling, data quality checks, pivots, search, time filters, rankings and word counts."""
