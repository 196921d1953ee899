"""Exact search for the largest inner products with two cover trees.

Vectors are dealt into blocks of bounded size by a hash. For each pair of a query block and a
candidate block one task builds a cover tree over either side and walks both together. A
node's centre and covering radius bound every product of its vectors, so a pair of nodes is
dropped once that bound is below the worst k-th score of all queries under the query node.
The best of all blocks are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Node:
    """``rows`` of a block within ``radius`` of ``centre``; children cover them more closely."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf_size: int = 64,
               shrink: float = 0.7) -> Node:
    """Cover ``rows`` with balls of ``shrink`` times the radius around points that are far from
    each other, and so on until a node has few or equal vectors."""
    points = vectors[rows]
    centre = points.mean(axis=0)
    away = np.sqrt(((points - centre) ** 2).sum(axis=1))
    node = Node(centre, float(away.max(initial=0.0)), rows)
    if len(rows) <= leaf_size or node.radius < 1e-9:
        return node
    nearest = np.full(len(rows), np.inf)
    owner = np.zeros(len(rows), int)
    chosen = int(away.argmax())
    count = 0
    while True:
        d = np.sqrt(((points - points[chosen]) ** 2).sum(axis=1))
        owner[d < nearest] = count
        nearest = np.minimum(nearest, d)
        count += 1
        chosen = int(nearest.argmax())
        if nearest[chosen] <= shrink * node.radius or count >= len(rows) // (leaf_size // 4):
            break
    parts = [rows[owner == c] for c in range(count)]
    if count > 1:
        node.children = [cover_tree(vectors, part, leaf_size, shrink) for part in parts if len(part)]
    return node


def dual_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` highest inner products with vectors of another id, and their ids;
    ties go to the smaller id. Places that no vector fills hold a score of minus infinity."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo("int64").max)

    def compare(q: np.ndarray, r: np.ndarray) -> None:
        products = queries[q] @ vectors[r].T
        products[query_ids[q][:, None] == ids[r][None, :]] = -np.inf
        all_scores = np.hstack([scores[q], products])
        all_ids = np.hstack([found[q], np.broadcast_to(ids[r], products.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[q] = np.take_along_axis(all_scores, best, 1)
        found[q] = np.take_along_axis(all_ids, best, 1)

    def search(q: Node, nodes: list[Node]) -> None:
        centres = np.array([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        bound = (centres @ q.centre + q.radius * np.sqrt((centres ** 2).sum(axis=1))
                 + radii * (np.sqrt((q.centre ** 2).sum()) + q.radius))
        bound += 1e-6 * (1 + np.abs(bound))  # rounding
        order = np.argsort(-bound)
        if q.children:
            worst = scores[q.rows, -1].min()
            left = [child for i in order if bound[i] >= worst
                    for child in (nodes[i].children or [nodes[i]])]
            for child in q.children if left else []:
                search(child, left)
            return
        for i in order:
            if bound[i] < scores[q.rows, -1].min():
                break
            if nodes[i].children:
                search(q, nodes[i].children)
            else:
                compare(q.rows, nodes[i].rows)

    if len(queries) and len(vectors):
        search(cover_tree(queries, np.arange(len(queries))), [cover_tree(vectors, np.arange(len(vectors)))])
    return scores, found


def _quantized(embedding: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL unless all are finite numbers."""
    v = F.transform(embedding, lambda x: x.cast("double"))
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(True)), F.transform(v, lambda x: F.floor(x * scale).cast("double")))


def top_products(vectors: DataFrame, k: int = 5, query_step: int = 50, scale: int = 256,
                 block: int = 8000) -> DataFrame:
    """For every row whose ``vec_id`` is divisible by ``query_step``, its ``k`` best others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of
    the quantised vectors, exact as long as it is below 2**53. Fewer than ``k`` others give
    fewer rows. Vectors that are NULL or hold a NULL or non-finite component take no part, nor
    do rows without an id; vectors are compared with those of equal length. Equal rows are one
    query but several candidates.
    """
    valid = vectors.select("vec_id", _quantized("embedding", scale).alias("v")) \
        .filter("vec_id is not null and v is not null").withColumn("dims", F.size("v"))
    rows = valid.count()
    blocks = -(-rows // block) or 1
    query_blocks = -(-rows // (query_step * block)) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", "v", F.monotonically_increasing_id()
                                                     if own == "block" else F.lit(0)), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)).cast("array<long>"))))

    queries = dealt(valid.filter(F.col("vec_id") % query_step == 0).dropDuplicates(["vec_id", "v"]),
                    "query_block", query_blocks, "block", blocks)
    candidates = dealt(valid, "block", blocks, "query_block", query_blocks)

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids = q["vec_id"].to_numpy("int64")
        scores, found = dual_search(np.stack(q["v"]), ids, np.stack(c["v"]), c["vec_id"].to_numpy("int64"), k)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": found[real],
                             "score": scores[real].astype("int64")})

    keys = ["block", "query_block", "dims"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
