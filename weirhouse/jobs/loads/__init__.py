"""File ingestion and export jobs: staged copies, reloads, exports, format conversions and readiness checks."""
