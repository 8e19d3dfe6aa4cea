"""Ingestion of landing zone files into the four raw tables."""
