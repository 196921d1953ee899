"""Column expressions shared by the jobs: UTC calendar helpers, hash keys, text
normalisation and typed reads of JSON payload fields. All are native Spark expressions."""
