"""Mixing sources to target weights.

Every document gets a random key from a hash of its id. Within a source, documents are taken
in the order of their keys until the source's budget of words is met; a budget beyond the
source's size takes whole epochs first. Running totals are worked out in two levels: sums of
key ranges, then rows of the one range in which the budget ends. No task holds a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import words
from lakeshore.llm.storage import stored


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3),
                   max_epochs: int = 3) -> DataFrame:
    """Share the total of ``size`` among the sources by weight.

    The sources, ordered by code point with NULL last, take ``weights`` in turn. No target
    exceeds ``max_epochs`` times its source's size; what is above that goes to the others by
    weight, until none is above. So every target is the smaller of its cap and ``level``
    times its weight, for one common level. Returns ``source``, ``source_size``, ``target``.
    """
    everywhere = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    since = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) \
        / F.sum("weight").over(since)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumns({"cap": F.col("source_size") * max_epochs,
                      "total": F.sum("source_size").over(everywhere),
                      "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)})
        .withColumn("level", level)
        .withColumn("turn", F.row_number().over(by_cap))
        .withColumn("level", F.min(F.when(  # the first that leaves no later source above its cap
            F.col("level") * F.col("weight") <= F.col("cap"), F.struct("turn", "level")))
            .over(everywhere)["level"])
        .select("source", "source_size", F.least(
            F.col("cap").cast("double"),
            F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole epochs, the words beyond them (``rest``), the key range in
    which they end (``cut``) and the words in the ranges before it."""
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("range")
    totals = ranges.withColumn("upto", F.sum("words").over(ahead))
    budget = F.round("target").cast("long")
    # With a budget of whole epochs and an empty source nothing is left over.
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("epochs", epochs.cast("long"))
            .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
            .withColumnRenamed("source", "of"))
    met = F.col("upto") >= F.col("rest")
    return (
        totals.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("source")
        .groupBy("of", "source_size", "target", "epochs", "rest")
        .agg(F.min(F.when(met, F.struct("range", (F.col("upto") - F.col("words")).alias("ahead"))))
             .alias("at"))
        .select("of", "source_size", "target", "epochs", "rest",
                F.col("at.range").alias("cut"), F.col("at.ahead").alias("ahead")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 0, rows_per_range: int = 20_000) -> DataFrame:
    """What the mix takes of each document.

    Returns a row per document: ``doc`` (all its columns), ``size`` (words), ``source_size``,
    ``target`` and ``taken``, the words taken with repeats counted. Each source's ``taken``
    adds up to its target, rounded; the last document in reach of the budget is taken in
    part. Reruns agree, as keys depend on ids and ``seed`` alone. NULL texts have size 0 and
    NULL sources form one source; documents with equal ids, or none, tie and are taken in
    order of size. An empty table gives an empty result.
    """
    size = F.size(words("text")).cast("long")
    key = F.xxhash64("doc_id", F.lit(seed))
    sizes = stored(docs.select("source", size.alias("size"), key.alias("key")), "mixing_sizes")
    bits = max(1, (max(1, sizes.count()) // rows_per_range).bit_length())

    def key_range(k: Column | str) -> Column:
        return F.shiftright(k, 64 - bits)

    plan = _cuts(sizes.withColumn("range", key_range("key")),
                 source_targets(sizes, weights, max_epochs))
    rows = (docs.select(F.struct("*").alias("doc"), size.alias("size"), key.alias("key"))
            .join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
            .withColumn("range", key_range("key")))
    in_order = (Window.partitionBy("of").orderBy("key", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    parted = F.least(F.col("size"), F.greatest(F.lit(0), F.col("rest") - F.col("ahead")
                     - F.coalesce(F.sum("size").over(in_order), F.lit(0))))
    whole = F.when(F.col("range") < F.col("cut"), F.col("size")).otherwise(0)
    at_cut = F.col("range").eqNullSafe(F.col("cut"))
    return (rows.filter(~at_cut).withColumn("part", whole)
            .unionByName(rows.filter(at_cut).withColumn("part", parted))
            .select("doc", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each row as often as it is taken, in the columns of ``docs``.

    Documents stay whole, so the last one of a source counts in full if at least half of it
    is within the budget. Those without words are left out.
    """
    mixed = mix_sources(docs, **options)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return (mixed.filter("taken > 0").filter(copies > 0)
            .select("doc", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("doc.*"))
