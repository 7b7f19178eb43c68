"""Data sources for entries, files and tables."""
