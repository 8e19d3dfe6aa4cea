"""Dashboard reports: leaderboards and chart data built from the metric tables."""
