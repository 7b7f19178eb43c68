"""Shared test utilities: sample data, a pure-Python reference implementation of the load, and comparison helpers."""
