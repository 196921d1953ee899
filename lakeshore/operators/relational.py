"""Relational building blocks that are more than one Spark call: co-grouping, null-safe
joins, join-size estimates from key counts, merging sorted tables with global positions,
dictionary encoding and run expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.scan import global_positions


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: Column,
            right_value: Column, left_order: Sequence[Column], right_order: Sequence[Column],
            left_name: str, right_name: str) -> DataFrame:
    """Per key present on either side, the ordered values of each side as two lists.

    One tagged union and one grouping (no join): a side without values gives an empty
    list, never NULL. NULL values are left out of the lists.
    """
    lstruct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(left_order)],
                       left_value.alias("v"))
    rstruct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(right_order)],
                       right_value.alias("v"))
    l_side = left.select(F.col(key), F.when(left_value.isNotNull(), lstruct).alias("_l"),
                         F.lit(None).cast(right.select(rstruct).schema[0].dataType).alias("_r"))
    r_side = right.select(F.col(key),
                          F.lit(None).cast(left.select(lstruct).schema[0].dataType).alias("_l"),
                          F.when(right_value.isNotNull(), rstruct).alias("_r"))
    grouped = l_side.unionByName(r_side).groupBy(key).agg(
        F.sort_array(F.collect_list("_l")).alias("_ls"),
        F.sort_array(F.collect_list("_r")).alias("_rs"))
    return grouped.select(key, F.transform("_ls", lambda x: x["v"]).alias(left_name),
                          F.transform("_rs", lambda x: x["v"]).alias(right_name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join in which NULL keys match each other (``<=>``); a plain join never
    matches NULL keys. Each key column appears once, from whichever side has the row."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    rest = [right[c] for c in right.columns if c not in keys]
    own = [F.coalesce(left[c], right[c]).alias(c) if c in keys else left[c] for c in left.columns]
    return left.join(right, cond, how).select(*own, *rest)


def join_sizes(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Row counts of the inner, left, right, full and cross joins on one key, computed
    from per-key counts (NULL keys never match); no join result is produced."""
    lc = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(F.col(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    both = lc.join(rc, "_k", "full").select(
        "_k", F.coalesce("_l", F.lit(0)).alias("l"), F.coalesce("_r", F.lit(0)).alias("r"))
    matched = F.col("_k").isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)
    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    t = both.agg(
        total(F.when(matched, F.col("l") * F.col("r")).otherwise(0)).alias("i"),
        total(F.when(~matched, F.col("l")).otherwise(0)).alias("lo"),
        total(F.when(~matched, F.col("r")).otherwise(0)).alias("ro"),
        total(F.col("l")).alias("ln"), total(F.col("r")).alias("rn"))
    return t.select(
        F.col("i").cast("bigint").alias("inner_rows"),
        (F.col("i") + F.col("lo")).cast("bigint").alias("left_rows"),
        (F.col("i") + F.col("ro")).cast("bigint").alias("right_rows"),
        (F.col("i") + F.col("lo") + F.col("ro")).cast("bigint").alias("full_rows"),
        (F.col("ln") * F.col("rn")).cast("bigint").alias("cross_rows"))


def merge_sorted(first: DataFrame, second: DataFrame, order: Sequence[Column],
                 bucket: Column, name: str = "position") -> DataFrame:
    """Both tables as one sequence with global positions 1..n in ``order``; on ties the
    rows of ``second`` come first. Duplicates are kept. ``bucket`` never decreases
    along ``order`` and slices the work (see :func:`global_positions`)."""
    both = (first.withColumn("_side", F.lit(1))
            .unionByName(second.withColumn("_side", F.lit(0))))
    return global_positions(both, [*order, F.col("_side")], bucket, name).drop("_side")


def dictionary_encode(df: DataFrame, col: str, code_name: str = "code",
                      prefix_chars: int = 3) -> tuple[DataFrame, DataFrame]:
    """Dense codes 0..n-1 for the distinct non-NULL values of ``col`` in binary order.

    Returns ``(dictionary, coded)``: the dictionary (code, value, uses) and ``df`` with
    the value replaced by its code (NULL stays NULL). Distinct values are sliced by a
    prefix, which keeps binary order, so no single task ranks all values.
    """
    uses = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("uses"))
    ranked = global_positions(uses, [F.col(col)],
                              F.substring(col, 1, prefix_chars).cast("binary"), "_pos")
    dictionary = ranked.select((F.col("_pos") - 1).cast("int").alias(code_name), col, "uses")
    others = [c for c in df.columns if c != col]
    coded = df.join(dictionary.select(col, code_name), col, "left").select(
        *others, code_name)
    return dictionary, coded


def expand_runs(runs: DataFrame, keys: Sequence[str], run_no: str, value: str,
                length: str) -> DataFrame:
    """Inverse of run collapsing: each run becomes ``length`` rows, numbered in order."""
    return (runs.select(*keys, run_no, value,
                        F.explode(F.sequence(F.lit(1), F.col(length))).alias("_i"))
            .select(*keys, run_no, "_i", value))
