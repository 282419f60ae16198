"""Reusable DataFrame operators: lookups, week dimensions, reshaping, profiling,
data-quality checks and interval arithmetic."""
