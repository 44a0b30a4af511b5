"""operators of the podrisk engine."""
