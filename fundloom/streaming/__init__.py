"""Structured Streaming jobs that process incoming NAVs."""
