"""Structured Streaming jobs that incrementally update the tables in a store.

The jobs accept arbitrarily late data, so they set no watermark. Where late rows can change earlier
results, history is persisted in the store's partitioned tables. Each micro-batch reads only the
buckets of the affected series and recomputes those series with the batch operators. Every job can
be safely stopped and restarted at any point.
"""
