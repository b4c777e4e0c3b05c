"""Structured Streaming versions of the corpus and trip jobs.

Every stream reads a folder of Parquet files that grows over time, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes to a
table folder in a way that survives stops, restarts and retried
micro-batches without losing or double counting a row.
"""
