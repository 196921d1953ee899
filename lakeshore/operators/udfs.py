"""Operators that run user Python: custom reducers, per-partition maps and order-keeping
row maps. Data crosses to Python in Arrow batches; the shuffles stay in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, key: str, value: str, *,
                  create: Callable, combine: Callable, merge: Callable,
                  state_fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Aggregate ``value`` per ``key`` with a user reducer given as three functions.

    ``create(v)`` makes a state from one value, ``combine(state, v)`` folds a value in,
    and ``merge(a, b)`` joins two states. Each partition builds one state per key it
    holds (no shuffle); Spark then shuffles those partial states by key and the states of
    each key are merged. ``merge`` must be associative and commutative, so the result
    does not depend on how rows fall into partitions. NULL values are skipped.
    """
    names = [n for n, _ in state_fields]
    state_schema = ", ".join(f"{n} {t}" for n, t in state_fields)
    key_type = dict(df.dtypes)[key]
    partial_schema = f"{key} {key_type}, {state_schema}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for k, v in zip(pdf[key].tolist(), pdf[value].tolist()):
                if v is None or (isinstance(v, float) and pd.isna(v)):
                    continue
                states[k] = create(v) if k not in states else combine(states[k], v)
        if states:
            rows = [(k, *s) for k, s in states.items()]
            yield pd.DataFrame(rows, columns=[key, *names])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for pdf in batches:
            for k, *state in pdf[[key, *names]].itertuples(index=False, name=None):
                state = tuple(state)
                merged[k] = state if k not in merged else merge(merged[k], state)
        if merged:
            yield pd.DataFrame([(k, *s) for k, s in merged.items()], columns=[key, *names])

    partials = df.select(key, value).mapInPandas(partial, partial_schema)
    # All partial states of a key meet in one partition; each holds at most one state per
    # input partition, so a hot key adds only a few rows there.
    return partials.repartition(key).mapInPandas(final, partial_schema)


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str, setup: Callable[[], object] | None = None) -> DataFrame:
    """Run ``fn`` over each Arrow batch of a partition, after one ``setup`` per partition.

    ``fn(batch, resource)`` may return any number of rows for a batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        for pdf in batches:
            yield fn(pdf, resource)

    return df.mapInPandas(run, schema)


def map_ordered(df: DataFrame, fn: Callable, in_col: str, out_col: str, out_type: str,
                order: Sequence[str], bucket, position: str = "position",
                keep: Sequence[str] = ()) -> DataFrame:
    """Apply a slow per-row function in parallel batches, keeping each row's position.

    The position (1..n in ``order``) is fixed before any parallel work, as a column, so
    however the batches are scheduled, every output row carries its input position. The
    function runs as a vectorised pandas UDF over Arrow batches. ``bucket`` is a column
    that never decreases along ``order``; positions are numbered within buckets and
    offset by the sizes of earlier buckets, so no single task sees every row.
    """
    from lakeshore.operators.scan import global_positions

    @F.pandas_udf(out_type)
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    ordered = global_positions(df, [F.col(c) for c in order], bucket, position)
    return ordered.select(position, *keep, apply(F.col(in_col)).alias(out_col))
