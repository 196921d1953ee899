"""Keeping one row per key: first or last by an explicit order, with whole-row ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
          largest: bool) -> DataFrame:
    # The struct compares field by field: the order first, then the other columns as a
    # final tie-break. A plain column used for ordering is carried once, under its name,
    # so wide columns (such as payloads) are not shuffled twice.
    fields, named = [], set()
    for i, o in enumerate(order):
        if isinstance(o, str) and o in df.columns and o not in keys and o not in named:
            fields.append(F.col(o))
            named.add(o)
        else:
            fields.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*fields, *[F.col(c) for c in rest if c not in named])
    agg = F.max(ranked) if largest else F.min(ranked)
    return (df.groupBy(*keys).agg(agg.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]))


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` per key (NULLs sort first); remaining ties go
    to the smallest row by its other columns, so the choice is deterministic."""
    return _pick(df, keys, order, largest=False)


def last_per_key(df: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str]) -> DataFrame:
    """The row with the largest ``order`` per key (NULLs lose); ties broken as above."""
    return _pick(df, keys, order, largest=True)


def first_delivery(events: DataFrame, id_col: str = "event_id",
                   received: str = "received_at",
                   tie_break: Sequence[str] = ("event_time", "event_type", "user_id",
                                               "payload")) -> DataFrame:
    """One copy per event id from an at-least-once log: the earliest received copy.

    Copies received at the same instant are ordered by those of ``tie_break``
    that ``events`` has, NULLs first.
    """
    present = [c for c in tie_break if c in events.columns]
    return first_per_key(events, [id_col], [received, *present])
