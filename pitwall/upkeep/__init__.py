"""Compaction and retention jobs for a warehouse and its landing folder."""
