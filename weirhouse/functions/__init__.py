"""Column expressions for strict parsing, text, dates, masking, seeded random values and UDFs."""
