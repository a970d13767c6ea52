"""Incremental loads: find each feed's pending data and ingest it."""
