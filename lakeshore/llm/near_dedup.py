"""Near-duplicate documents by one-permutation hashing.

A document is the set of its shingles, runs of a few words. One hash of each shingle fills the bins of a
signature with their minima; empty bins copy a filled one chosen by a random order that
depends on the bin alone (optimal densification). Documents that agree in a band of bins
share a bucket.

Equal sets are merged first. In each bucket all members are then compared with one centre,
so candidates grow with the documents and not with their pairs, and every candidate is
confirmed on the full sets. Documents that still share a bucket with another group are
matched exactly: sets that overlap enough have one of their rarest shingles in common. Each
document is compared with one member of every group that it has such a shingle in common
with, and then only with members that differ from that one in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from lakeshore.llm.text import ascii_lower, let, words
from lakeshore.llm.storage import stored

BANDS, ROWS = 30, 5
BINS = BANDS * ROWS
_EMPTY = np.uint64(2**64 - 1)


def shingle_set(w: Column, length: int) -> Column:
    """Hashes of the distinct shingles of ``length`` words of an array of words; fewer words
    are one shingle."""
    whole = F.transform(F.slice(w, length, F.greatest(F.size(w), F.lit(1))),
                        lambda x, i: F.xxhash64(*[F.get(w, i + k) for k in range(length - 1)], x))
    return F.array_distinct(F.when(F.size(w).between(1, length - 1), F.array(F.xxhash64(w)))
                            .otherwise(whole))


def text_shingles(text: str, length: int) -> Column:
    """The shingles of a text in lower case."""
    return let(words(ascii_lower(F.col(text))), lambda w: shingle_set(w, length))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` minima for each set of 64-bit hashes; an empty set gives all ones."""
    out = np.full((len(sets), BINS), _EMPTY)
    for row, shingles in zip(out, sets, strict=True):  # one at a time, as there may be millions in all
        mixed = np.asarray(shingles, "int64").view("uint64") * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        bins = (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)) % np.uint64(BINS)
        np.minimum.at(row, bins.astype("int64"), mixed)

    orders = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
    filled = out != _EMPTY
    rows = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    for k in range(BINS):
        source = orders[:, k]
        open_bins = (out[rows] == _EMPTY) & filled[rows][:, source]
        r, c = np.nonzero(open_bins)
        out[rows[r], c] = out[rows[r], source[c]]
        rows = rows[(out[rows] == _EMPTY).any(axis=1)]
        if not len(rows):
            break
    return out


@F.pandas_udf(StructType().add("bands", ArrayType(LongType())).add("sketch", BinaryType()))
def banded(sets: pd.Series) -> pd.DataFrame:
    """For each set a hash of each band of its signature, and a byte of each bin."""
    bins = signatures(list(sets))
    bands = bins.reshape(-1, BANDS, ROWS)
    mixed = np.broadcast_to(np.arange(BANDS, dtype="uint64"), bands.shape[:2]).copy()
    for k in range(ROWS):
        mixed = (mixed ^ bands[:, :, k]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(29)
    return pd.DataFrame({"bands": list(mixed.view("int64")),
                         "sketch": [row.tobytes() for row in bins.astype("uint8")]})


def may_match(percent: int):
    """Whether two sketches, of sets with at least ``n`` shingles, agree in so many bins that
    the sets can overlap by ``percent``: six standard deviations below the expected share."""

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), "uint8").reshape(-1, BINS) for x in (a, b))
        share = percent / 100
        slack = 6 * np.sqrt(share * (1 - share) / np.minimum(BINS, n.to_numpy()))
        return pd.Series((left == right).mean(axis=1) >= share - slack)

    return check


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked with its smallest neighbour. Both are minima and joins, so a
    node may have any number of neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a > b").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").filter("b > low").select(F.col("b").alias("a"),
                                                                 F.col("low").alias("b"))
        edges = smaller.unionByName(low.withColumnRenamed("low", "b")).distinct()


def _texts_of(ids: DataFrame, texts: DataFrame, most_broadcast: int = 1_000_000) -> DataFrame:
    """The ``texts`` with one of the ``ids``. Up to ``most_broadcast`` ids go to every task, so
    that other texts need no shuffle."""
    ids = stored(ids.distinct(), "wanted_ids")
    if ids.count() <= most_broadcast:
        ids = F.broadcast(ids)
    return texts.join(ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    side = {x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}
    sets = F.struct(*[text_shingles(f"text_{x}", length).alias(x) for x in "ab"])
    alike = let(sets, lambda s: let(F.size(F.array_intersect(s.a, s.b)), lambda common: (
        common * 100 >= (F.size(s.a) + F.size(s.b) - common) * percent)))
    return pairs.join(side["a"], "a").join(side["b"], "b").filter(alike).select("a", "b")


def _rarest(lists: DataFrame, keep: Column) -> DataFrame:
    """The first ``keep`` of each row's ``items``, ordered from rare to common among the rows of the
    same ``of``: ``item`` and its place ``pos`` in that order. Items of a single row are left out."""
    row = [c for c in lists.columns if c != "items"]
    items = stored(lists.select(*row, F.explode("items").alias("item")), "items")
    return (items.join(items.groupBy("of", "item").agg(F.count("*").alias("df")), ["of", "item"])
            .groupBy(*row).agg(F.sort_array(F.collect_list(F.struct("df", "item"))).alias("ordered"))
            .select(*row, F.posexplode(F.slice("ordered", 1, keep.cast("int")))).filter("col.df > 1")
            .select(*row, "pos", F.col("col.item").alias("item")))


def groups_in_reach(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's ``id`` with the larger groups ``of`` that may hold a set that overlaps with its
    own by ``percent``; misses none.

    ``sets`` has ``id``, ``items``, ``n`` (their number), ``root`` (its group) and the group's ``size``.
    Order shingles from rare to common. The first one that two sets share leaves room, in what
    follows it in each set, for the whole overlap that they need. So it is among the first few.
    """
    rare = stored(_rarest(sets.withColumn("of", F.lit(0)), F.expr(f"n - ceil(n * {percent} / 100) + 1"))
                  .drop("of"), "rare_shingles")
    # Documents meet groups and not their members, of which there may be many.
    groups = rare.groupBy("item", F.col("root").alias("of"), F.col("size").alias("size2")).agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("pos")).alias("room"))
    return (rare.join(groups, "item").filter("size < size2 or size = size2 and root < of")
            .filter(F.least(F.col("n") - F.col("pos"), "room") * (100 + percent)
                    >= (F.col("n") + F.col("low")) * percent)
            .filter(f"n * 100 >= low * {percent} and high * 100 >= n * {percent}")
            .select("id", "of").distinct())


def shared_difference_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a document and a member of a group that may overlap by ``percent``.

    ``apart`` has ``id``, ``of`` (a group) and ``centre``, a member of it that is not similar to the
    document; ``sets`` is as in :func:`groups_in_reach`. What differs between two sets is what
    differs between one of them and the centre, less what both differ in. The document
    alone is too far from the centre, so a similar member shares more than half of its own differences
    with it. One of these is among the rarer half, which hardly any other member has.
    """
    near, far = 100 - percent, 100 + percent
    members = sets.select("id", F.col("root").alias("of")).join(
        apart.select("of", "centre").distinct(), "of").filter("id <> centre")
    both = (apart.select("id", "of", "centre", F.lit(False).alias("inside"))
            .unionByName(members.withColumn("inside", F.lit(True)))
            .join(sets.select("id", "n", "items"), "id")
            .join(sets.select(F.col("id").alias("centre"), F.col("n").alias("n_centre"),
                              F.col("items").alias("others")), "centre"))
    lists = both.select("id", "of", "inside", "n", "n_centre", F.concat(
        F.array_except("items", "others"), F.array_except("others", "items")).alias("items")).withColumn(
        "d", F.size("items"))
    shared = F.expr(f"if(inside, floor((d * {far} - (n - n_centre) * {near}) / {2 * far}) + 1, "
                    f"greatest(1, ceil((d * {far} - (n + n_centre) * {near}) / {2 * far})))")
    first = stored(_rarest(lists, F.col("d") - shared + 1), "rare_differences")
    right = first.filter("inside").select("of", "item", *[F.col(c).alias(f"{c}2") for c in ("id", "n", "d", "pos")])
    return (first.filter("not inside").join(right, ["of", "item"])
            .filter(f"least(d - pos, d2 - pos2) * {2 * far} >= (d + d2) * {far} - (n + n2) * {near}")
            .filter(_sizes_fit(percent))
            .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct())


def _sizes_fit(percent: int) -> Column:
    """Sets whose sizes differ by more can't overlap enough."""
    return F.least("n", "n2") * 100 >= F.greatest("n", "n2") * percent


def near_duplicates(docs: DataFrame, percent: int = 80, star_rounds: int = 1,
                    shingle_words: int = 5) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-word shingles overlap by ``percent`` of
    their union or more, directly or through others.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (true for that document). Texts without words are
    linked with nothing. Rows without an id are linked with nothing either; their component
    is NULL and they are kept. Repeated rows count as one document. An empty table gives an
    empty result.
    """
    texts = docs.select("doc_id", "text")
    sets = stored(
        texts.select("doc_id", words(ascii_lower(F.col("text"))).alias("w"))
        .select("doc_id", F.sort_array(shingle_set(F.col("w"), shingle_words)).alias("shingles"))
        .select("doc_id", F.size("shingles").cast("long").alias("n_shingles"),
                F.xxhash64("shingles").alias("k1"), F.hash("shingles").alias("k2"),
                banded("shingles").alias("b"))
        .select("doc_id", "n_shingles", "k1", "k2", "b.*"), "shingles")
    classes = stored(
        sets.filter("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"),
             F.any_value("sketch").alias("sketch")), "classes")

    sizes = classes.select(F.col("first_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")
    # Only ids go into the buckets; sizes and sketches are looked up for the pairs that come out.
    members = classes.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket")).withColumn(
        "root", F.col("id"))
    links = classes.sparkSession.createDataFrame([], "a long, b long")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def grouped(pairs: DataFrame) -> DataFrame:
        """Each linked document's group, with the pairs that prove similar added."""
        ends = [sizes.select(F.col("id").alias(x), F.col("n").alias(f"n{i}"), F.col("sketch").alias(f"sketch{i}"))
                for x, i in (("a", ""), ("b", "2"))]
        pairs = (pairs.join(ends[0], "a").join(ends[1], "b").filter(_sizes_fit(percent))
                 .filter(may_match(percent)("sketch", "sketch2", F.least("n", "n2"))).select("a", "b"))
        found = stored(_confirmed(stored(pairs, "pairs"), texts, percent, shingle_words), "confirmed")
        return connected_components(found.unionByName(
            roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    for turn in range(star_rounds + 1):
        # The same documents tend to be centres of all their buckets, so pairs recur.
        centre = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "root"))
        others = members.groupBy("bucket").agg(
            centre.alias("c"), F.count("*").alias("size"), F.min("root").alias("low"),
            F.max("root").alias("high")).filter("size > 1 and low < high").drop("low", "high")
        members = stored(members.join(others, "bucket"), "buckets")
        if members.isEmpty():
            break
        if turn == star_rounds:
            # The documents in the largest buckets are the most like the rest of their groups.
            open_docs = stored(members.groupBy("id", "root").agg(F.sum("size").alias("shared")), "open")
            groups = open_docs.groupBy(F.col("root").alias("of")).agg(
                F.count("*").alias("size"), F.max_by("id", F.struct("shared", "id")).alias("centre"))
            sets_of = stored(
                _texts_of(open_docs.select(F.col("id").alias("doc_id")), texts)
                .groupBy(F.col("doc_id").alias("id")).agg(F.any_value("text").alias("text"))
                .select("id", text_shingles("text", shingle_words).alias("items"))
                .join(open_docs.select("id", F.col("root").alias("of")), "id").join(groups, "of")
                .select("id", "items", F.size("items").alias("n"), F.col("of").alias("root"), "size"), "open_sets")
            reach = stored(groups_in_reach(sets_of, percent).join(groups, "of"), "reach")
            roots = grouped(reach.select(F.least("id", "centre").alias("a"),
                                         F.greatest("id", "centre").alias("b")).distinct())
            now = [roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in ("id", "centre")]
            apart = stored(reach.filter("size > 1").join(now[0], "id", "left").join(now[1], "centre", "left")
                           .filter("coalesce(id_root, id) <> coalesce(centre_root, centre)")
                           .select("id", "of", "centre"), "apart")
            roots = grouped(shared_difference_pairs(apart, sets_of, percent))
            break
        roots = grouped(
            members.filter("root <> c.root")
            .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct())
        members = (members.filter("size > 2 and id <> c.id").select("bucket", "id")
                   .join(roots.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("root", F.coalesce("root", "id")))
    groups = classes.select("k1", "k2", "n_shingles", F.col("first_id").alias("node")).join(
        roots, "node", "left").select("k1", "k2", "n_shingles", F.coalesce("root", "node").alias("root"))
    return (sets.drop("bands", "sketch").join(groups, ["k1", "k2", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("root", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
