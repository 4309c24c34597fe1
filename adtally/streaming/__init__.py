"""Structured Streaming jobs: landing, rollup, totals, dedup and intake."""
