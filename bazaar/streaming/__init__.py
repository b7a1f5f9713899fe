"""Structured Streaming loads: export files and landed order lines as they arrive."""
