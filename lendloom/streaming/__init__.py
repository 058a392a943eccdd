"""Structured Streaming jobs for ingestion, aggregation, scoring and metrics.

Each job stores its output table and checkpoint in one folder and guarantees exactly-once delivery
across restarts. Late data is never dropped, so there are no watermarks; state is one fixed-size row
per key.
"""
