"""Structured Streaming jobs over landing folders of the transaction feed and fold files."""
