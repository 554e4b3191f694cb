"""Structured Streaming jobs that watch a directory for new Parquet files.

Each job checkpoints to its output directory and writes every micro-batch to a separate path, so it can be restarted
without losing or duplicating rows. Data can arrive arbitrarily late, so there are no watermarks and state is never
evicted. Per-key state is kept small and stored in RocksDB rather than on the heap.
"""
