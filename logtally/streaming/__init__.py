"""Structured Streaming jobs: running reports and word counts, and validated ingest.

Progress and aggregation state live in a checkpoint folder, so a stopped
query resumes where it left off. Results are written per micro-batch under a
folder named by the batch id and overwritten on replay, which makes the sinks
idempotent: a batch re-run after a failure replaces its own output instead of
adding to it.
"""
