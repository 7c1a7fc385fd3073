"""Helpers for multi-step plans: working directories, lineage truncation, literal tables and concurrent actions."""
