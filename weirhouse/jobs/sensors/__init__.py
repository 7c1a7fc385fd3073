"""Sensor streaming jobs: air-quality readings, per-minute counts and feed monitoring logs."""
