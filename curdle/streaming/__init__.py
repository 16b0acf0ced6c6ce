"""Incremental versions of the fact load and of the running statistics.

Sales arrive as Parquet files in a folder. Each job is a Structured Streaming query with
its own checkpoint, so it can be stopped after any micro-batch and restarted without loss
or double counting. No watermark is set: a row that arrives long after its sale date is
still counted.
"""
