"""Readers and writers for landing zone files, input datasets and stored tables."""
