"""Loan applications: staging, a star schema with fraud flags, reporting views, streaming alerts and fraud rings."""
