"""Ordered scans that stay parallel when one key holds a large share of the rows.

A window partitioned by a hot key sends all of that key's rows to one task. These
operators cut each key's rows into slices (``bucket``: a column that never decreases along
the order, such as the hour of an event time), scan within each ``(key, slice)`` and carry
one summary row per slice forward: the running count, maximum or last value of all earlier
slices. The summaries are aggregates, far smaller than the rows, so the only per-key window
runs over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import reliable_checkpoint

_B = "_slice"


def _earlier(keys: Sequence[str]) -> Window:
    return (Window.partitionBy(*keys).orderBy(_B)
            .rowsBetween(Window.unboundedPreceding, -1))


def global_positions(df: DataFrame, order: Sequence[Column], bucket: Column,
                     name: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition sort.

    Each slice is numbered on its own, and slice offsets come from a window over the
    per-slice counts (one row per slice).
    """
    base = _stored(df.withColumn(_B, bucket))
    counts = base.groupBy(_B).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        _B, F.coalesce(F.sum("_cnt").over(
            Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    placed = base.repartition(_B).join(offsets, _B)
    local = F.row_number().over(Window.partitionBy(_B).orderBy(*order))
    return (placed.withColumn(name, (F.col("_off") + local).cast("long"))
            .drop(_B, "_off"))


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    The per-slice summary and the row-level pass both read the stored rows, so the input
    (often a deduplication) is computed once, and a lost executor costs a re-read, not a
    recomputation. Stored rows do not keep a partitioning, so callers store before their
    one shuffle, not after it.
    """
    return reliable_checkpoint(df)


def keyed_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    bucket: Column, name: str = "seq_no") -> DataFrame:
    """Position 1..n of each row within its key, in ``order``; hot keys stay split.

    The rows are stored once (so the input is computed once); slice counts come from the
    stored rows by a partial aggregate; the rows are then hash-partitioned on
    ``(key, slice)`` once, and both the join with the offsets and the numbering window
    run on that partitioning.
    """
    base = _stored(df.withColumn(_B, bucket))
    counts = base.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(*keys, _B, F.coalesce(
        F.sum("_cnt").over(_earlier(keys)), F.lit(0)).alias("_off"))
    placed = base.repartition(*keys, _B).join(offsets, [*keys, _B])
    numbered = placed.withColumn("_ln", F.row_number().over(
        Window.partitionBy(*keys, _B).orderBy(*order)))
    return (numbered.withColumn(name, (F.col("_off") + F.col("_ln")).cast("long"))
            .drop(_B, "_off", "_ln"))


def keyed_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                       amount: str, aggs: dict[str, Column] | None = None) -> DataFrame:
    """How the running sum of ``amount`` moves in each slice of a key's rows.

    Returns ``keys, slice, before`` (the sum of all earlier slices), ``total`` (the slice's own
    sum) and ``lowest`` (the smallest running sum right after any of its rows, counted from the
    key's first row), plus one column per entry of ``aggs`` over the slice's rows. Rows are
    shuffled once, by ``(key, slice)``; only the slices' sums meet per key.
    """
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    running = df.withColumn(_B, bucket).withColumn("_sum", F.sum(amount).over(
        w_local.rowsBetween(Window.unboundedPreceding, 0)))
    slices = running.groupBy(*keys, _B).agg(
        F.sum(amount).alias("total"), F.min("_sum").alias("_low"),
        *[c.alias(n) for n, c in (aggs or {}).items()])
    before = F.coalesce(F.sum("total").over(_earlier(keys)), F.lit(0))
    return (slices.withColumn("before", before).withColumn("lowest", F.col("before") + F.col("_low"))
            .withColumnRenamed(_B, "slice").drop("_low"))


def keyed_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
               value: str, time_col: str, listed: str | None = None) -> DataFrame:
    """Collapse each key's ordered rows into runs of consecutive equal ``value``.

    Returns ``keys, run_no, value, first_<time_col>, run_length``. A row starts a run when
    it is the key's first row or its value differs from the previous row's (NULL equal to
    NULL). ``order`` must be a total order within a key (end it with a unique column).
    With ``listed``, a run also has the non-NULL values of that column as an array, in order.

    Row-level work is one shuffle of the stored rows on ``(key, slice)``: a window
    numbers the runs inside each slice and the rows are summed into partial runs without
    a further shuffle. Per-slice summaries (run count, first and last value) decide
    whether a slice's first partial run continues the previous slice's last run, and give
    each slice its run-number offset; continuing partial runs are then merged.
    """
    v = F.col(value)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    base = _stored(df.withColumn(_B, bucket))
    local = base.repartition(*keys, _B).withColumn("_prev", F.lag(v).over(w_local)) \
        .withColumn("_ln", F.row_number().over(w_local))
    starts = (F.col("_ln") == 1) | ~F.col("_prev").eqNullSafe(v)
    local = local.withColumn("_lrun", F.sum(starts.cast("long")).over(
        w_local.rowsBetween(Window.unboundedPreceding, 0)))
    lists, merged = [], []
    if listed:
        entry = F.when(F.col(listed).isNotNull(), F.struct(*order, F.col(listed).alias("_x")))
        lists = [F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["_x"]).alias("_list")]
        pieces = F.sort_array(F.collect_list(F.struct(_B, "_lrun", "_list")))
        merged = [F.flatten(F.transform(pieces, lambda x: x["_list"])).alias(listed)]
    partial = _stored(local.groupBy(*keys, _B, "_lrun").agg(
        F.first(v).alias("_v"), F.min(time_col).alias("_t"), F.count(F.lit(1)).alias("_n"), *lists))
    by_slice = Window.partitionBy(*keys).orderBy(_B)
    summary = partial.groupBy(*keys, _B).agg(
        F.max("_lrun").alias("_runs"), F.min_by("_v", F.col("_lrun")).alias("_first"),
        F.max_by("_v", F.col("_lrun")).alias("_last"))
    continues = ((F.row_number().over(by_slice) > 1)
                 & F.lag("_last").over(by_slice).eqNullSafe(F.col("_first")))
    summary = summary.withColumn("_cont", continues.cast("long"))
    summary = summary.select(
        *keys, _B, "_cont",
        F.coalesce(F.sum(F.col("_runs") - F.col("_cont")).over(_earlier(keys)), F.lit(0))
        .alias("_off"))
    numbered = partial.join(summary, [*keys, _B]).withColumn(
        "run_no", F.col("_off") + F.col("_lrun") - F.col("_cont"))
    return numbered.groupBy(*keys, "run_no").agg(
        F.min_by("_v", F.struct(_B, "_lrun")).alias(value),
        F.min("_t").alias(f"first_{time_col}"),
        F.sum("_n").alias("run_length"), *merged)


def keyed_interval_islands(df: DataFrame, keys: Sequence[str], start: str, end: str,
                           bucket: Column,
                           aggs: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Merge closed intervals that overlap or touch, transitively, per key.

    Rows are ordered by start; a row opens a new island when its start is beyond the
    largest end of all earlier rows of the key. Returns one row per island:
    ``keys, island_start, island_end, members``, plus one column per entry of ``aggs``,
    given as ``name: (aggregate over member rows, merge)`` with merge one of ``"sum"``,
    ``"min"`` or ``"max"``.

    Work on rows is one shuffle: the stored rows are hash-partitioned on
    ``(key, slice)``, the largest end of earlier slices is joined in (from a per-slice
    summary), a window marks opening rows, and the rows are summed into partial islands
    per slice without a further shuffle. A partial island whose opening row lies in an
    earlier slice is then attached to the last island opened before its slice (again from
    a per-slice summary) and partial islands are merged. No step puts a key's rows in
    one task.
    """
    s, e = F.col(start), F.col(end)
    aggs = aggs or {}
    base = _stored(df.withColumn(_B, bucket))
    end_carry = (base.groupBy(*keys, _B).agg(F.max(e).alias("_slice_end"))
                 .select(*keys, _B, F.max("_slice_end").over(_earlier(keys)).alias("_carry")))
    w_local = Window.partitionBy(*keys, _B).orderBy(start)
    placed = base.repartition(*keys, _B).join(end_carry, [*keys, _B])
    reach = F.greatest(F.max(e).over(w_local.rowsBetween(Window.unboundedPreceding, -1)),
                       F.col("_carry"))
    flagged = placed.withColumn("_opens", reach.isNull() | (s > reach))
    # A range frame takes every row with a start up to this one, ties included, so rows
    # sharing a start always land in the same island whatever order ties are sorted in.
    flagged = flagged.withColumn("_local_open", F.max(F.when(F.col("_opens"), s)).over(
        w_local.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    partial = _stored(flagged.groupBy(*keys, _B, "_local_open").agg(
        F.min(s).alias("_s"), F.max(e).alias("_e"), F.count(F.lit(1)).alias("_n"),
        *[c.alias(f"_p_{n}") for n, (c, _) in aggs.items()]))
    open_carry = (partial.groupBy(*keys, _B).agg(F.max("_local_open").alias("_slice_open"))
                  .select(*keys, _B,
                          F.max("_slice_open").over(_earlier(keys)).alias("_open_carry")))
    merges = {"sum": F.sum, "min": F.min, "max": F.max}
    islands = (partial.join(open_carry, [*keys, _B])
               .withColumn("_island", F.coalesce("_local_open", "_open_carry")))
    return islands.groupBy(*keys, "_island").agg(
        F.min("_s").alias("island_start"), F.max("_e").alias("island_end"),
        F.sum("_n").alias("members"),
        *[merges[m](f"_p_{n}").alias(n) for n, (_, m) in aggs.items()]).drop("_island")


def chunked_lists(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                  value: Column, name: str) -> DataFrame:
    """Each key's values as one list in ``order``, built from per-slice sorted chunks.

    Sorting happens per ``(key, slice)``; the final step only concatenates the chunks of a
    key in slice order. The result row of a key must hold its whole list.
    """
    sliced = df.withColumn(_B, bucket)
    chunk = (sliced.groupBy(*keys, _B)
             .agg(F.sort_array(F.collect_list(F.struct(*order, value.alias("_v"))))
                  .alias("_items"))
             .select(*keys, _B, F.transform("_items", lambda x: x["_v"]).alias("_chunk")))
    return (chunk.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(_B, "_chunk"))).alias("_chunks"))
            .select(*keys, F.flatten(F.transform("_chunks", lambda c: c["_chunk"])).alias(name)))


def keyed_ranks(df: DataFrame, keys: Sequence[str], value: str, bucket: Column,
                rank_name: str = "rank", dense_name: str = "dense_rank") -> DataFrame:
    """Rank rows within each key by ``value`` descending, with gaps and densely.

    ``bucket`` must never decrease as ``value`` grows (for example the whole part of a
    price), so every row of a higher bucket has a strictly higher value. Rows are ranked
    within ``(key, bucket)``, and each bucket is offset by the rows and distinct values
    of the buckets above it, so a key with very many rows is spread over many tasks. The
    rows are stored once and shuffled once; the offsets come from a per-bucket summary.
    """
    base = _stored(df.withColumn(_B, bucket))
    summary = base.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"),
                                          F.count_distinct(value).alias("_nd"))
    above = (Window.partitionBy(*keys).orderBy(F.col(_B).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = summary.select(*keys, _B,
                             F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_ro"),
                             F.coalesce(F.sum("_nd").over(above), F.lit(0)).alias("_do"))
    placed = base.repartition(*keys, _B).join(offsets, [*keys, _B])
    w = Window.partitionBy(*keys, _B).orderBy(F.col(value).desc())
    return (placed.withColumn(rank_name, (F.col("_ro") + F.rank().over(w)).cast("int"))
            .withColumn(dense_name, (F.col("_do") + F.dense_rank().over(w)).cast("int"))
            .drop(_B, "_ro", "_do"))


MICROS_PER_DAY = 86_400_000_000


def keyed_rolling(df: DataFrame, keys: Sequence[str], time_col: str, width_micros: int,
                  aggs: dict[str, Column]) -> DataFrame:
    """Add rolling aggregates over each key's rows in ``[t - width, t]`` (inclusive).

    Rows are sliced by UTC day of ``time_col``; each row also goes, as context, to the
    slices of the following days its window can reach. Every frame then lies wholly in
    one ``(key, day)`` slice, so a key with very many rows is spread over its days, and
    each row is copied at most ``ceil(width / day)`` times. Only a slice's own rows are
    returned.
    """
    reach = -(-width_micros // MICROS_PER_DAY)
    t = F.unix_micros(F.col(time_col))
    day = F.floor(t / F.lit(MICROS_PER_DAY))
    copies = df.withColumn("_d", day).withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.lit(reach))))
    placed = copies.withColumn(_B, F.col("_d") + F.col("_k"))
    w = (Window.partitionBy(*keys, _B).orderBy(t)
         .rangeBetween(-width_micros, 0))
    rolled = placed.select("*", *[a.over(w).alias(n) for n, a in aggs.items()])
    return rolled.where(F.col("_k") == 0).drop("_d", "_k", _B)
