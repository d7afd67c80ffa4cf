"""Structured Streaming versions of the loaders and the cohort metrics."""
