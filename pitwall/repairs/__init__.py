"""Repairs for data errors that the loads cannot fix because they never update stored rows.

Each repair persists its plan first, then applies the changes that are still pending. This makes
repairs resumable and idempotent: a rerun completes an interrupted run and is otherwise a no-op.
"""
