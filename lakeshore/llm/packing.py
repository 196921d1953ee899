"""Best-fit packing of documents into fixed-length training sequences.

Only piece lengths matter for packing, and there are at most as many lengths as a sequence
has tokens. So the histogram of lengths, small at any corpus size, goes to the driver, which
packs it by bin completion: fill a sequence around the longest piece left, trying fillings
that no other filling beats, and prune what cannot improve on the best packing so far. The
result is a list of patterns ("these lengths, so many times"). Pieces of a length are then
numbered in parallel and take the pattern places of that length in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tokenizing import END, ship_vocabulary, worker_tokenizer
from lakeshore.llm.storage import stored

Pattern = tuple[tuple[int, ...], int]


def fillings(room: int, counts: Counter, most: int = 3, effort: int = 2000) -> list[tuple[int, ...]]:
    """Up to ``most`` ways to fill ``room`` with the lengths in ``counts``, least waste first.

    Longer pieces are tried first, so of two fillings with equal sums the one with fewer and
    longer pieces comes first; it dominates the other, as short pieces still fit anywhere.
    Each step settles how many pieces of one length are taken, so the search is as deep as a
    filling has distinct lengths. ``effort`` bounds it, but it always includes the greedy best
    fit.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    best: dict[int, tuple[int, ...]] = {}
    steps = 0

    def search(at: int, left: int, chosen: list[tuple[int, int]], full: bool) -> bool:
        """True once the room is filled exactly or the effort is spent. ``full`` is false if
        another piece of the last length would have fitted."""
        nonlocal steps
        steps += 1
        fits = False
        while at < len(lengths):
            n = lengths[at]
            if n > left:
                at = max(at + 1, int(np.searchsorted(descending, -left)))
                continue
            fits = True
            most_of_n = min(counts[n], left // n)
            for k in range(most_of_n, 0, -1):
                chosen.append((n, k))
                done = search(at + 1, left - n * k, chosen, k == most_of_n)
                chosen.pop()
                if done:
                    return True
            at += 1
        if not fits and full:
            best.setdefault(left, tuple(n for n, k in chosen for _ in range(k)))
        return left == 0 or steps > effort

    descending = -np.array(lengths or [0])
    search(0, room, [], True)
    return [best[waste] for waste in sorted(best)[:most]]


def pack_lengths(counts: dict[int, int], capacity: int, effort: int = 4000) -> list[Pattern]:
    """Patterns that hold every piece of the histogram, in as few sequences as found.

    Branch and bound over bin completions. The first descent takes the best filling each
    time; later ones swap in the next best. A branch ends when its waste so far already rules
    out fewer sequences than the incumbent has. ``effort`` bounds the branches after the first
    complete packing.
    """
    total = sum(n * c for n, c in counts.items())
    least = -(-total // capacity)
    best: list[Pattern] = []
    best_bins: float = np.inf
    stack: list[tuple[Counter, tuple, int, int]] = [(Counter(counts), (), 0, 0)]
    tried = 0
    while stack and best_bins > least and (best_bins == np.inf or tried < effort):
        left, packed, bins, waste = stack.pop()
        tried += best_bins < np.inf
        # Waste that the remaining pieces cannot win back means at least this many sequences.
        if -(-(total + waste) // capacity) >= best_bins:
            continue
        left = +left
        if not left:
            best_bins, best = bins, []
            while packed:  # a linked list, last pattern first
                packed, pattern = packed
                best.append(pattern)
            continue
        longest = max(left)
        left[longest] -= 1
        options = fillings(capacity - longest, left)
        left[longest] += 1
        for chosen in reversed(options):
            pattern = (longest, *chosen)
            need = Counter(pattern)
            times = min(left[n] // k for n, k in need.items())
            after = left.copy()
            for n, k in need.items():
                after[n] -= k * times
            stack.append((after, (packed, (pattern, times)), bins + times,
                          waste + times * (capacity - sum(pattern))))
    return best


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Each document's ids and its end mark, cut into pieces of at most ``capacity``. Only the
    first piece of a long document can be shorter. A NULL text counts as empty."""
    ship_vocabulary(docs.sparkSession, tokenizer_dir)

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(tokenizer.ids(text), END).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                rows += [(doc_id, i, max(0, end - capacity), end) for i, end in enumerate(ends)]
                rows[-len(ends):] = [(d, i, a, b - a, crc32(ids[a:b].tobytes()))
                                     for d, i, a, b in rows[-len(ends):]]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048,
                   rows_per_slice: int = 100_000) -> DataFrame:
    """A row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and its
    ``sequence_id`` and ``offset`` there.

    Sequences are filled from 0 without gaps. Empty and NULL texts still have an end mark and
    so a piece. Repeated rows are packed once each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, tokenizer_dir, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slices = max(1, sum(histogram.values()) // rows_per_slice)

    places, sequence, used = [], 0, Counter()
    for pattern, times in pack_lengths(histogram, capacity):
        offset = 0
        for n, k in Counter(pattern).items():
            # The k pieces of equal length in each of these sequences take consecutive ranks.
            places.append((n, used[n], used[n] + k * times, k, sequence, offset))
            used[n] += k * times
            offset += n * k
        sequence += times
    # Sorted by length and first rank; as long as there are patterns, whatever the corpus.
    table = np.array(sorted(places), "int64").reshape(-1, 6)

    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("length").orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0))
                         .alias("ahead"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (sliced.withColumn("rank", F.row_number().over(within)).join(ahead, ["length", "slice"])
              .withColumn("rank", F.col("rank") - 1 + F.col("ahead")))
    plan = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan.value
        starts = rows[:, 0] * (1 << 44) + rows[:, 1]
        n, r = length.to_numpy("int64"), rank.to_numpy("int64")
        row = rows[np.searchsorted(starts, n * (1 << 44) + r, side="right") - 1]
        nth = r - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 4] + nth // row[:, 3],
                             "offset": row[:, 5] + nth % row[:, 3] * n})

    return ranked.withColumn("at", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
