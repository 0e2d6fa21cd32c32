"""Structured Streaming jobs: continuous staging, document state, status counts and the report."""
