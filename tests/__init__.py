"""Tests for the pitwall library."""
