"""Structured Streaming jobs: landing files merged into the raw table as they arrive."""
