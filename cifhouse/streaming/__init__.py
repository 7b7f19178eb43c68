"""Structured Streaming jobs that load and monitor files as they arrive.

Each job takes a streaming DataFrame and a `Schedule`, and returns the running query. Jobs can be stopped and
restarted at any point, because reprocessing a micro-batch is idempotent.
"""
