"""Structured Streaming jobs with idempotent per-micro-batch commits."""
