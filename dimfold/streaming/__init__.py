"""Structured Streaming forms of the incremental jobs.

Each job reads its raw table as a file stream, keeps its aggregation state in
the checkpoint, and writes every micro-batch through ``foreachBatch`` into its
own changelog folder (replaced if the batch is replayed after a failure), so a
restart neither loses nor double-counts rows.  Readers take the latest row
per key.  No watermark is set: late rows must still update their own day, so
state is kept per key for the life of the query.
"""
