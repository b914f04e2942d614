"""The reports: lazy DataFrame-in, DataFrame-out definitions, with DuckDB reference SQL."""
