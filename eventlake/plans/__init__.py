"""Ready-to-run jobs. Each public function takes ``(spark, folder)``, reads
the named Parquet tables in ``folder`` and returns a DataFrame; ``*_sql``
modules and constants hold DuckDB reference SQL for the same results."""
