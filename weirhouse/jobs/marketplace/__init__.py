"""Second-hand marketplace pipeline: loads raw extracts through bronze and silver into one denormalised gold table."""
