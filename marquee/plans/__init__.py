"""Multi-job pipelines: the daily refresh, publishing, and backfills of past dates."""
