"""Changing tables over a change log: snapshots, time travel, incremental reads, diffs,
expiry, upserts and deletes.

A change log holds full-state change rows ``(key, seq, op, ...)``: the highest ``seq`` per
key is the latest, and ``op == 'd'`` marks a delete. Plain Parquet has no MERGE or UPDATE,
so every operator returns the new state as a DataFrame, to be written to a new folder.
The latest change is always picked before deletes are dropped; doing it the other way
round would bring deleted keys back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.dedup import last_per_key

DELETE_OP = "d"


def latest_changes(log: DataFrame, key: str, seq: str) -> DataFrame:
    """The highest-``seq`` change row of each key, deletes included."""
    return last_per_key(log, [key], [seq])


def snapshot(log: DataFrame, key: str, seq: str, op: str = "op",
             time_col: str | None = None, at: Column | None = None) -> DataFrame:
    """Live rows of the table: latest change per key, deletes dropped.

    With ``at``, only changes with ``time_col <= at`` count: the table as it was then.
    """
    if at is not None:
        log = log.where(F.col(time_col) <= at)
    return latest_changes(log, key, seq).where(F.col(op) != DELETE_OP)


def changes_since(log: DataFrame, key: str, seq: str, time_col: str,
                  after: Column, until: Column) -> DataFrame:
    """Latest change of every key touched in ``(after, until]``, deletes included."""
    window = log.where((F.col(time_col) > after) & (F.col(time_col) <= until))
    return latest_changes(window, key, seq)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str,
                  cols: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes turning ``old`` into ``new``.

    One row per differing key: ``change`` and ``old_<c>``/``new_<c>`` for each compared
    column. Values compare NULL-safely.
    """
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in cols],
                   F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in cols],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    out = [key, change.alias("change")]
    for c in cols:
        out += [f"old_{c}", f"new_{c}"]
    return j.select(*out).where(F.col("change").isNotNull())


def apply_diff(old: DataFrame, diff: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Apply a :func:`snapshot_diff` result to ``old``; gives the new snapshot back."""
    kept = old.select(key, *cols).join(diff.select(key), key, "left_anti")
    changed = (diff.where(F.col("change") != "delete")
               .select(key, *[F.col(f"new_{c}").alias(c) for c in cols]))
    return kept.unionByName(changed)


def expire_history(log: DataFrame, key: str, seq: str, time_col: str, horizon: Column,
                   op: str = "op") -> DataFrame:
    """Drop versions no snapshot at or after ``horizon`` can see.

    Kept: every change after the horizon, plus each key's latest change at or before it
    unless that change is a delete.
    """
    distinct_log = log.distinct()
    later = distinct_log.where(F.col(time_col) > horizon)
    base = snapshot(distinct_log, key, seq, op, time_col, horizon)
    return later.unionByName(base.select(*log.columns))


def upsert(target: DataFrame, updates: DataFrame, key: str, seq: str,
           op: str = "op") -> DataFrame:
    """Merge change rows into a table: replace matched keys, insert new ones, remove keys
    whose latest update is a delete. Keys without updates stay as they are."""
    latest = latest_changes(updates, key, seq)
    untouched = target.join(latest.select(key), key, "left_anti")
    merged = latest.where(F.col(op) != DELETE_OP).select(*target.columns)
    return untouched.unionByName(merged)


def soft_delete(state: DataFrame, key: str, deleted: str,
                flag: str = "deleted") -> DataFrame:
    """Rows stay, but a row whose boolean column ``deleted`` is true keeps only its key;
    every other column is NULL. The marker is returned as ``flag``."""
    d = F.col(deleted)
    others = [c for c in state.columns if c not in (key, deleted)]
    return state.select(
        key, *[F.when(d, F.lit(None)).otherwise(F.col(c)).alias(c) for c in others],
        d.alias(flag))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column],
                 flag: str | None = None) -> DataFrame:
    """``UPDATE df SET c = expr WHERE cond``: rows where ``cond`` is not TRUE are unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    out = df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})
    return out.withColumn(flag, hit) if flag else out


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE FROM df WHERE cond``: only rows where ``cond`` is TRUE go; NULL keeps."""
    return df.where(~F.coalesce(cond, F.lit(False)))
