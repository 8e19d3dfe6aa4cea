"""Data quality checks on the raw logs and snapshots: invalid data, dropped rows and drift."""
