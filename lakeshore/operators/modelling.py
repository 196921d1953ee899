"""Warehouse modelling: normalised tables, data-vault hubs, links and satellites, and
anchor models. Hash keys are lower-case hex MD5 of the decimal or text key, joined with
``|`` for composite keys, so any engine can recompute them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import col_of, md5_text
from lakeshore.session import reliable_checkpoint


def vault_hub(sightings: DataFrame, key: str, load_ts: str, source: str, hk_name: str,
              source_rank: Column | None = None,
              existing: DataFrame | None = None) -> DataFrame:
    """One row per business key: hash key, key, first sighting and its source.

    ``source_rank`` orders sources that tie on the first sighting (smaller wins). With an
    ``existing`` hub, only keys absent from it are returned, so reruns insert nothing.
    """
    rank = source_rank if source_rank is not None else F.col(source)
    first = (sightings.groupBy(key)
             .agg(F.min(F.struct(F.col(load_ts).alias("t"), rank.alias("r"),
                                 F.col(source).alias("s"))).alias("_f")))
    hub = first.select(md5_text(key).alias(hk_name), key,
                       F.col("_f.t").alias("first_seen"), F.col("_f.s").alias("record_source"))
    if existing is not None:
        hub = hub.join(existing.select(key), key, "left_anti")
    return hub


def vault_link(df: DataFrame, keys: Sequence[str], first_col: str, hk_name: str,
               count_name: str) -> DataFrame:
    """One row per distinct key combination: link hash key, keys, first date, rows."""
    return df.groupBy(*keys).agg(F.min(first_col).alias("first_date"),
                                 F.count(F.lit(1)).alias(count_name)) \
        .select(md5_text(*keys).alias(hk_name), *keys, "first_date", count_name)


def vault_satellite(versions: DataFrame, parent: str, load_ts: str, hash_diff: Column,
                    attrs: Sequence[str]) -> DataFrame:
    """Attribute history with a row only when the attributes change (by ``hash_diff``)."""
    w = Window.partitionBy(parent).orderBy(load_ts)
    with_hash = versions.withColumn("hash_diff", hash_diff)
    prev = F.lag("hash_diff").over(w)
    return (with_hash.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
            .select(parent, F.col(load_ts).alias("load_date"), *attrs, "hash_diff"))


def normalize(wide: DataFrame, dim_cols: Sequence[str], key_name: str,
              date_col: str) -> tuple[DataFrame, DataFrame]:
    """Split repeated attributes into their own table keyed by a hash of them.

    Returns ``(dimension, facts)``: one dimension row per distinct ``dim_cols`` with the
    first and last ``date_col``, and every wide row with ``dim_cols`` replaced by the key.
    """
    dim = (wide.groupBy(*dim_cols)
           .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
           .select(md5_text(*dim_cols).alias(key_name), *dim_cols, "first_date", "last_date"))
    rest = [c for c in wide.columns if c not in dim_cols]
    facts = wide.select(md5_text(*dim_cols).alias(key_name), *rest)
    return dim, facts


def anchor_tables(log: DataFrame, natural_key: str, seq: str, time_col: str,
                  attributes: Mapping[str, str | Column], knots: Mapping[str, str],
                  anchor_name: str) -> dict[str, DataFrame]:
    """Anchor model of a full-state change log.

    Returns the anchor (surrogate key and first load), a ``natural_key`` attribute, one
    historised table per attribute (a row when the value changes), one knot per knotted
    column (distinct values with their own keys) and one historised tie from the anchor
    to each knot.
    """
    hk = f"{anchor_name}_hk"
    values = {name: col_of(expr) for name, expr in attributes.items()}
    values |= {name: F.when(F.col(column).isNotNull(), md5_text(column)) for name, column in knots.items()}
    # One window finds the changes of every attribute and tie. The marked log is stored, and
    # each table is a filter over it.
    w = Window.partitionBy(hk).orderBy(seq)
    state = F.struct(*[v.alias(name) for name, v in values.items()])
    marked = log.withColumns({hk: md5_text(natural_key), "_state": state}).withColumns(
        {"_before": F.lag("_state").over(w), "_first": F.row_number().over(w) == 1})
    marked = reliable_checkpoint(marked.select(hk, "_state", seq, time_col, *{natural_key, *knots.values()}, "_first", *[
        (F.col("_first") | ~F.col(f"_before.{name}").eqNullSafe(F.col(f"_state.{name}"))).alias(f"_new_{name}")
        for name in values]))
    first = marked.where("_first")
    out = {
        anchor_name: marked.groupBy(hk).agg(F.min(time_col).alias("first_load")),
        f"{anchor_name}_natural_key": first.select(hk, F.col(natural_key).cast("string").alias("natural_key")),
    }

    def changes(name: str, column: str) -> DataFrame:
        return marked.where(f"_new_{name}").select(hk, F.col(f"_state.{name}").alias(column), seq, time_col)

    for name in attributes:
        out[f"{anchor_name}_{name}"] = changes(name, name)
    for name, column in knots.items():
        out[f"knot_{name}"] = (marked.where(F.col(f"_new_{name}") & F.col(column).isNotNull())
                               .select(F.col(f"_state.{name}").alias(f"{name}_id"), F.col(column).alias(name)).distinct())
        out[f"tie_{anchor_name}_{name}"] = changes(name, f"{name}_id")
    return out


def reassemble_latest(tables: Mapping[str, DataFrame], anchor_name: str,
                      attributes: Sequence[str], knots: Sequence[str]) -> DataFrame:
    """Latest value of every attribute and knot per anchor, joined back into one row."""
    hk = f"{anchor_name}_hk"

    def latest(df: DataFrame, name: str) -> DataFrame:
        if "natural_key" == name:
            return df
        return (df.groupBy(hk).agg(F.max_by(F.col(name), F.col(df.columns[2])).alias(name)))

    view = tables[anchor_name].select(hk)
    for name in attributes:
        table = tables[f"{anchor_name}_{name}"]
        view = view.join(latest(table, name), hk, "left")
    for name in knots:
        kid = f"{name}_id"
        tie = latest(tables[f"tie_{anchor_name}_{name}"], kid)
        view = (view.join(tie, hk, "left")
                .join(tables[f"knot_{name}"], kid, "left").drop(kid))
    return view
