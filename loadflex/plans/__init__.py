"""End-to-end jobs and named queries, each a function of (spark, tables_dir)."""
