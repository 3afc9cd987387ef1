"""Spark jobs that build validated data marts from an online shop's raw exports and CDC feeds."""

__version__ = "0.1.0"
