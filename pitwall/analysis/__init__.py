"""Detailed championship, pace and tyre analyses that supplement the published reports."""
