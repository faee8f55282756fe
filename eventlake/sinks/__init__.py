"""Writers: table replacement, day-partition overwrite, keyed Parquet
upserts, \\001-delimited text and relational report tables."""
