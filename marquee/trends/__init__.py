"""Time-series analyses of titles, the trending chart and genres across snapshots."""
