"""Structured Streaming jobs for file-based change data capture (CDC) feeds."""
