"""Schemas and I/O for raw exports, holiday lists and stored tables."""
