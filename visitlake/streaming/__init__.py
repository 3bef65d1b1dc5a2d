"""Structured Streaming jobs: landing files to marts, streaming dedup and counts."""
