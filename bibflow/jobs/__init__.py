"""Jobs over stored tables: each takes (spark, tables_dir, ...) and returns a DataFrame."""
