"""Readers and writers: the project's Parquet tables, text formats, columnar formats and
partitioned, bucketed or compacted table layouts."""
