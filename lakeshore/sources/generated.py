"""Generated tables: repeatable rows derived from a row number, for load tests and for
joining against small literal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def series(spark: SparkSession, n: int, labels: Sequence[tuple[str, int]] = (),
           foreign_range: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` rows: ``id`` 1..n, a weighted ``label`` chosen by a hash of the id, an
    optional foreign key in 1..``foreign_range`` and a hashed ``name``.

    Every value is a function of the id (MD5-based), so reruns and retried tasks give the
    same rows, and the table is generated in parallel.
    """
    df = spark.range(1, n + 1, numPartitions=partitions)
    h = F.conv(F.substring(F.md5(F.col("id").cast("string")), 1, 8), 16, 10).cast("long")
    cols = [F.col("id"), F.concat(F.lit("name_"), F.substring(F.md5(F.col("id")
                                                                    .cast("string")), 1, 10))
            .alias("name")]
    if labels:
        total = sum(w for _, w in labels)
        bucket = F.pmod(h, F.lit(total))
        expr, upto = None, 0
        for label, weight in labels:
            upto += weight
            expr = (F.when(bucket < upto, F.lit(label)) if expr is None
                    else expr.when(bucket < upto, F.lit(label)))
        cols.append(expr.alias("label"))
    if foreign_range:
        cols.append((F.pmod(F.xxhash64("id"), F.lit(foreign_range)) + 1).alias("ref_id"))
    return df.select(*cols)


def values(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal table, to join or filter with."""
    return spark.createDataFrame(list(rows), schema)
