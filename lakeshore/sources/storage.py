"""Writing results as tables and reading them back.

Jobs write into fresh folders (see :func:`lakeshore.session.work_path`) and never
overwrite a folder that the same plan reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def store_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a new ``path`` and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a catalog table ``name`` (Parquet) and return the table."""
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
