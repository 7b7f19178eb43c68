"""End-to-end jobs that modify a warehouse."""
