"""Data-quality and profiling reports: column profiles, functional dependencies between
columns, daily volume anomalies and duplicate groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: table rows, NULLs, NULL share and exact distinct non-NULL values.

    All columns are profiled in one aggregate over the table; the one-row result is then
    unpivoted into one row per column.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    stacked = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"),
                 F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(cols)])).alias("p")).select("_rows", "p.*")
    nulls = F.col("_rows") - F.col("non_null")
    return stacked.select("column_name", F.col("_rows").alias("rows"), nulls.alias("nulls"),
                          (nulls / F.col("_rows")).alias("null_share"), "distinct_values")


def dependency_share(df: DataFrame, a: str, b: str) -> DataFrame:
    """Share of rows whose ``a`` value occurs with exactly one distinct ``b`` value (NULL
    counting as a value). One row: ``share``."""
    per_a = df.groupBy(a).agg(
        F.count(F.lit(1)).alias("_n"),
        # NULL is a value here: count distinct over a NULL-safe wrapper.
        F.count_distinct(F.struct(F.col(b).alias("v"))).alias("_nb"))
    return per_a.agg((F.sum(F.when(F.col("_nb") == 1, F.col("_n")).otherwise(0))
                      / F.sum("_n")).alias("share"))


def daily_volume_anomalies(daily: DataFrame, date_col: str, count_col: str,
                           lookback: int = 7, tolerance: float = 0.5) -> DataFrame:
    """Flag days whose count strays from the mean of the ``lookback`` days before.

    ``daily`` holds one row per day with events. A calendar spine from the first to the
    last day fills missing days with 0. The spine and the trailing window run over one
    row per day, a small aggregate.
    """
    bounds = daily.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias(date_col))
    filled = (spine.join(daily, date_col, "left")
              .select(date_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")
                      .alias(count_col)))
    w = Window.orderBy(date_col).rowsBetween(-lookback, -1)
    n_before = F.count(F.lit(1)).over(w)
    mean = F.when(n_before == lookback, F.avg(F.col(count_col)).over(w))
    out = filled.withColumn("trailing_mean", mean)
    anomaly = F.coalesce(
        F.abs(F.col(count_col) - F.col("trailing_mean")) > F.lit(tolerance) * F.col("trailing_mean"),
        F.lit(False))
    return out.withColumn("anomaly", anomaly)


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Groups of rows equal over ``cols`` (NULL equal to NULL) that occur twice or more."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rule_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Every row once per rule it fails, with the rule name (a rule that is NULL for a row
    does not fail it)."""
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()])
    return (df.select("*", F.explode(flags).alias("rule")).where(F.col("rule").isNotNull()))


def repeat_rows(df: DataFrame, times: str, chunk: int = 100_000,
                partitions: int | None = None) -> DataFrame:
    """Each row repeated ``times`` times (0 or less: dropped), without one task producing
    a huge repeat count: counts are cut into chunks of at most ``chunk``, the chunks are
    spread over partitions, and each chunk is expanded where it lands."""
    n = F.col(times)
    chunks = (df.where(n > 0)
              .withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
              .withColumn("_len", F.least(F.lit(chunk), n - F.col("_c") * chunk)))
    spread = chunks.repartition(partitions) if partitions else chunks.repartition(
        F.col("_c"), *[F.col(c) for c in df.columns if c != times])
    return (spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_len"))))
            .drop("_c", "_len", "_i"))
