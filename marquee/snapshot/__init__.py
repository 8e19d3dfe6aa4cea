"""The daily snapshot (one row per title per day) and the archive that persists it between runs."""
