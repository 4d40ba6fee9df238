"""One lazy DataFrame plan per report, each with DuckDB reference SQL beside it."""
