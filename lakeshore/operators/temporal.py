"""Effective-dated histories: validity ranges, as-of joins and range joins.

A history row ``(key, start, values...)`` holds from ``start`` until the key's next row.
Ranges are half-open, with a NULL end for the current version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(history: DataFrame, key: str, start: str,
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_from`` (the row's start) and ``valid_to`` (the next start, NULL for the
    latest). Assumes one row per ``(key, start)``."""
    w = Window.partitionBy(key).orderBy(start)
    return (history.withColumn(valid_to, F.lead(start).over(w))
            .withColumnRenamed(start, valid_from))


def asof_join(probes: DataFrame, history: DataFrame, probe_key: str, probe_time: str,
              hist_key: str, hist_time: str, values: Sequence[str]) -> DataFrame:
    """For each probe, the latest history row of its key at or before the probe time.

    Both sides are stacked and ordered per key by time, history before probes on equal
    times; a forward fill of the last history row (as one struct, so a NULL value in the
    latest version is not filled from an older one) gives each probe its version. The
    fill runs per ``(key, UTC day)`` slice on rows stored and shuffled once; the last
    version of earlier days comes from a per-slice summary, so a key with very many rows
    is spread over its days. Adds ``values`` and ``hist_time``; NULL when no version
    applies.
    """
    from lakeshore.session import reliable_checkpoint

    ver_type = history.select(
        F.struct(*[F.col(v) for v in values], F.col(hist_time).alias("_since"))).schema[0].dataType
    probe_type = probes.select(F.struct(*[F.col(c) for c in probes.columns])).schema[0].dataType
    h = history.select(
        F.col(hist_key).alias("_k"), F.col(hist_time).alias("_t"), F.lit(0).alias("_side"),
        F.struct(*[F.col(v) for v in values], F.col(hist_time).alias("_since")).alias("_ver"),
        F.lit(None).cast(probe_type).alias("_probe"))
    p = probes.select(
        F.col(probe_key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(ver_type).alias("_ver"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"))
    day = F.floor(F.unix_micros("_t") / F.lit(86_400_000_000))
    base = reliable_checkpoint(h.unionByName(p).withColumn("_slice", day))
    by_slice = Window.partitionBy("_k").orderBy("_slice")
    summary = (base.groupBy("_k", "_slice")
               .agg(F.max_by("_ver", F.when(F.col("_side") == 0, F.col("_t"))).alias("_last"))
               .select("_k", "_slice", F.last("_last", ignorenulls=True).over(
                   by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    w = (Window.partitionBy("_k", "_slice").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    placed = base.repartition("_k", "_slice").join(summary, ["_k", "_slice"])
    filled = placed.withColumn(
        "_cur", F.coalesce(F.last("_ver", ignorenulls=True).over(w), F.col("_carry")))
    return (filled.where(F.col("_side") == 1)
            .select("_probe.*", *[F.col(f"_cur.{v}").alias(v) for v in values],
                    F.col("_cur._since").alias(hist_time)))


def next_join(probes: DataFrame, history: DataFrame, probe_key: str, probe_time: str,
              hist_key: str, hist_time: str, values: Sequence[str]) -> DataFrame:
    """For each probe, the first history row of its key at or after the probe time.

    This is :func:`asof_join` with time running backwards. Adds ``values`` and ``hist_time``;
    NULL when no row follows.
    """
    def mirrored(name: str) -> Column:
        return F.timestamp_micros(-F.unix_micros(name))

    back = asof_join(probes.withColumn(probe_time, mirrored(probe_time)),
                     history.withColumn(hist_time, mirrored(hist_time)),
                     probe_key, probe_time, hist_key, hist_time, values)
    return back.withColumns({probe_time: mirrored(probe_time), hist_time: mirrored(hist_time)})


def overlay_histories(histories: Mapping[str, DataFrame], key: str, start: str,
                      bucket: Column) -> DataFrame:
    """Several histories of the same keys as one: periods in which no value changes.

    ``histories`` maps a value column to a table with ``key``, ``start`` and that column, one row
    per key and start. Returns ``key, valid_from, valid_to`` (NULL for the last period) and the
    value columns. A history without a row so far is NULL, and so is a value that is NULL.
    Restated values start no period; the first row of a key always does.

    Each key's rows are cut into slices by ``bucket``, an expression over ``start`` that never
    decreases with it. The values at the start of a slice and the first change after it come from
    per-slice summaries, so a key with a very long history is spread over its slices.
    """
    from lakeshore.session import reliable_checkpoint

    names = list(histories)
    starts = None
    for name, history in histories.items():
        # In a struct, a NULL value differs from having no row.
        rows = history.select(key, start, F.lit(name).alias("_of"), *[
            (F.struct(F.col(n)) if n == name else F.lit(None).cast(
                histories[n].select(F.struct(n)).schema[0].dataType)).alias(f"_{n}") for n in names])
        starts = rows if starts is None else starts.unionByName(rows)
    moments = reliable_checkpoint(
        starts.groupBy(key, start).agg(*[F.first(f"_{n}", ignorenulls=True).alias(f"_{n}") for n in names])
        .withColumn("_slice", bucket))

    slices = Window.partitionBy(key).orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(key, "_slice")
               .agg(*[F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), F.col(start))).alias(f"_{n}") for n in names])
               .select(key, "_slice", (F.row_number().over(slices) > 1).alias("_continues"),
                       *[F.last(f"_{n}", ignorenulls=True).over(earlier).alias(f"_{n}_before") for n in names]))
    within = Window.partitionBy(key, "_slice").orderBy(start)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    states = moments.repartition(key, "_slice").join(carried, [key, "_slice"]).select(
        key, "_slice", start, "_continues",
        F.struct(*[F.col(f"_{n}_before")[n].alias(n) for n in names]).alias("_before"),
        F.struct(*[F.coalesce(F.last(f"_{n}", ignorenulls=True).over(upto), f"_{n}_before")[n].alias(n)
                   for n in names]).alias("_state"))
    first = F.row_number().over(within) == 1
    previous = F.when(first, F.col("_before")).otherwise(F.lag("_state").over(within))
    changes = reliable_checkpoint(
        states.withColumn("_new", (first & ~F.col("_continues")) | ~previous.eqNullSafe(F.col("_state")))
        .where("_new").select(key, "_slice", start, "_state"))

    later = slices.rowsBetween(1, 1)
    following = changes.groupBy(key, "_slice").agg(F.min(start).alias("_first")).select(
        key, "_slice", F.first("_first").over(later).alias("_following"))
    until = F.coalesce(F.lead(start).over(within), "_following")
    return changes.join(following, [key, "_slice"]).select(
        key, F.col(start).alias("valid_from"), until.alias("valid_to"), "_state.*")


def range_join(facts: DataFrame, ranges: DataFrame, fact_key: str, fact_time: Column,
               range_key: str, valid_from: str = "valid_from",
               valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Join each fact to the range of its key that contains its time (half-open, NULL end
    open). An equi-join on the key plus a range condition; each fact matches at most one
    range when the ranges of a key do not overlap."""
    cond = ((facts[fact_key] == ranges[range_key]) & (fact_time >= ranges[valid_from])
            & (ranges[valid_to].isNull() | (fact_time < ranges[valid_to])))
    return facts.join(ranges, cond, how)
