"""The shop's cleaned tables, data marts and reports, each with DuckDB reference SQL for tests."""
