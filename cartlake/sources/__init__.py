"""Readers and writers for files, versioned datasets, catalog tables and databases."""
