"""Data-quality jobs for raw lines and typed tables."""
