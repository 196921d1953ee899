"""Intermediate results of the operators, written once to the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import work_path
from lakeshore.sources.storage import store_parquet

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in here remove their shuffle files when they end, not when the driver
    happens to collect its garbage. Meant for queries whose result is stored."""
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and go on from the written table: it cuts the lineage, survives lost
    executors, and later steps read only the columns that they use."""
    with brief_shuffles(df.sparkSession):
        return store_parquet(df, work_path(df.sparkSession, name), compression="zstd")
