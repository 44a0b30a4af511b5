"""plans of the podrisk engine."""
