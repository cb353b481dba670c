"""Structured Streaming jobs: follow landed envelope files micro-batch by micro-batch."""
