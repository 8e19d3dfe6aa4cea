"""Film and TV trend analytics on Spark: builds daily snapshots, metrics and reports from landed feeds."""

__version__ = "0.1.0"
