"""Jobs over the domain's tables. Each job is a function ``(spark, data_dir, ...)`` that
reads the raw tables it needs and returns a DataFrame; parameters have defaults. Where a
job's result can be stated in SQL, the module carries that SQL as a constant beside it,
written for DuckDB over the same Parquet tables, and the tests compare the two."""
