"""Table layout jobs: time-partitioned folders with pruning on the time column, dynamic
partition overwrite, partition retention, compaction of small files, bucketed tables and
repartitioning."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import utc_date


def redistribute(df: DataFrame, n: int, by: Sequence[str], mode: str = "hash") -> DataFrame:
    """Lay rows out in ``n`` partitions: ``hash`` or ``range`` on ``by`` (a shuffle), or
    ``coalesce`` to fewer partitions by merging neighbours (no shuffle)."""
    if mode == "hash":
        return df.repartition(n, *by)
    if mode == "range":
        return df.repartitionByRange(n, *by)
    if mode == "coalesce":
        return df.coalesce(n)
    raise ValueError(f"unknown mode {mode!r}")


def write_by_day(df: DataFrame, path: str, ts_col: str, part_col: str = "event_date") -> None:
    """Write with one folder per UTC date of ``ts_col``.

    Rows of a day are brought together first, so a folder gets few files; large days are split.
    """
    df.withColumn(part_col, utc_date(ts_col)).hint("rebalance", part_col).write.partitionBy(part_col).parquet(path)


def read_time_range(spark: SparkSession, path: str, ts_col: str, lo: Column, hi: Column,
                    part_col: str = "event_date") -> DataFrame:
    """Rows with ``lo <= ts < hi`` from a day-partitioned table.

    Callers state the range on the time column only; the matching range of day folders
    is derived and added, so the scan prunes partitions instead of reading every day.
    """
    day_lo = utc_date(lo)
    day_hi = utc_date(hi - F.expr("INTERVAL 1 MICROSECOND"))
    t = spark.read.parquet(path)
    return t.where((F.col(part_col) >= day_lo) & (F.col(part_col) <= day_hi)
                   & (F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay. Rerunning
    with the same rows gives the same table. Rows of a partition are brought together first."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def partition_folder(by: str, value: object) -> str:
    """The folder that Spark gives the rows with ``value`` in a table partitioned by ``by``."""
    if value is None:
        return f"{by}=__HIVE_DEFAULT_PARTITION__"
    # Characters that Spark writes as %XX in folder names.
    return f"{by}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def replace_partitions(df: DataFrame, path: str, by: str, scope: Sequence[object] | None = None) -> None:
    """Make the partitions of ``scope`` (values of ``by``; default: all) hold the rows of ``df``
    and nothing else.

    Unlike :func:`overwrite_partitions`, a partition of the scope for which ``df`` has no rows
    ends up empty, for every reader of the files. Others stay untouched. The table is made if it
    is missing. ``df`` is read several times, so it should be a stored table.
    """
    df.limit(0).write.mode("append").partitionBy(by).parquet(path)
    # One row per partition, read from folder names.
    present = {r[0] for r in df.sparkSession.read.schema(df.schema).parquet(path).select(by).distinct().collect()}
    filled = {r[0] for r in df.select(by).distinct().collect()}
    if filled:
        overwrite_partitions(df, path, [by])
    for value in present - filled:
        if scope is None or value in scope:
            df.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_folder(by, value)}")


def drop_partitions_before(spark: SparkSession, table: str, part_col: str,
                           keep_from: str) -> list[str]:
    """Drop whole partitions of a catalog table whose ``part_col`` is before
    ``keep_from``. Reads only the partition list (one entry per partition), never rows."""
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    old = [p for p in parts if p.split("=", 1)[1] < keep_from]
    if old:
        specs = ", ".join(f"PARTITION ({part_col} = '{p.split('=', 1)[1]}')" for p in old)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return old


def compact(df: DataFrame, path: str, sort: Sequence[Column], rows_per_file: int) -> None:
    """Rewrite ``df`` into few large files, each sorted and holding at most
    ``rows_per_file`` rows, under a new ``path``.

    Rows are range-partitioned on the sort key into about ``rows / rows_per_file``
    partitions and sorted within each, so files hold contiguous, ordered key ranges.
    """
    rows = df.count()
    n = max(1, math.ceil(rows / rows_per_file))
    (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted on ``key``, so joins of two
    such tables with equal bucket counts read co-partitioned data with no shuffle."""
    (df.write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)
