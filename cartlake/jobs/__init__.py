"""Idempotent batch jobs that read, validate and publish data."""
