"""Writing the lake's tables."""
