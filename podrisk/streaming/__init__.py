"""streaming of the podrisk engine."""
