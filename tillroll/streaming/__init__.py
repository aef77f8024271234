"""Structured Streaming versions of validation, quarantine and the report metrics."""
