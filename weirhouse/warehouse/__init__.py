"""Warehouse table maintenance: dimensions, change history, summary tables, corrections and audit logging."""
