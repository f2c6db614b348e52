"""Structured Streaming sources, running totals, change logs, windows, landing and jobs."""
