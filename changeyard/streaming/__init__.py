"""Structured Streaming jobs: capture ingest, keyed tables and maintained reports.

Every job reads its input as a stream with a declared schema, does its work
per micro-batch in ``foreachBatch`` with the same DataFrame functions the
batch jobs use, and writes each micro-batch's output under its batch id with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  Progress lives in the query's checkpoint folder.
"""
