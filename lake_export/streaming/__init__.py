"""Structured Streaming jobs: incremental exports, upserts and running totals."""
