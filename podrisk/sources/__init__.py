"""sources of the podrisk engine."""
