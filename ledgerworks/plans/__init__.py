"""Jobs: read stored tables, run operators, store marts. Each takes (spark, tables_dir)."""
