"""Structured Streaming jobs: files as they land into bronze, silver and gold."""
