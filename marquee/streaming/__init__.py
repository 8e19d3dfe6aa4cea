"""Structured Streaming jobs that update tables incrementally as data arrives.

Rows can arrive days late and must not be dropped, so state cannot be evicted with a watermark. Spark's state
store therefore holds only small aggregates: sums per date and genre. State that grows with the row count is
stored in date-partitioned logs, where partitions that a batch does not affect add no processing cost.

Each job returns a configured `DataStreamWriter` with its checkpoint stored alongside its tables. The caller
sets the trigger and starts the query. A restarted query resumes from its checkpoint.
"""
