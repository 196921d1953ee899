"""Lines that many documents share, in an index that documents can join and leave.

An exact table counts for each line the documents that hold it. Cuckoo filters, one for each
shard of the lines, hold a two-byte mark for every line that reaches ``min_docs`` documents.
Adding or removing documents changes the counts of their lines only, and puts marks in or takes
them out where a count crosses the limit; removing what was added restores both.

When documents are cleaned, the filters screen their lines while the texts are read. Only
lines with a mark, true or false, are shuffled and looked up in the exact table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lakeshore.llm.storage import stored

SLOTS = 4
_TURNS = 500
_WHITE_SPACE = " \t\n\x0b\f\r"
_COUNTS = StructType([StructField(c, LongType()) for c in ("line", "line2", "docs")])
_FILTERS = StructType([StructField("shard", IntegerType()), StructField("marks", BinaryType())])


@dataclass(frozen=True)
class LineIndex:
    """``counts``: ``line`` and ``line2`` (two hashes of a line) and ``docs``, the documents with
    it. ``filters``: the ``marks`` of each ``shard`` that has any."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int


# Cuckoo filters: rows of SLOTS marks, 0 where free. A line's mark lies in one of two rows, and
# each row follows from the other one and the mark.


def _mark_and_row(lines: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    h = lines.astype("int64").view("uint64") * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(31)
    return (h >> np.uint64(40)).astype("uint16") | np.uint16(1), (h & np.uint64(rows - 1)).astype("int64")


def _other_row(row: np.ndarray, mark: np.ndarray, rows: int) -> np.ndarray:
    return row ^ ((mark.astype("uint64") * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(20)).astype("int64") & (rows - 1))


def _nth_of_row(row: np.ndarray) -> np.ndarray:
    """How many earlier entries name the same row; ``row`` is sorted."""
    return np.arange(len(row)) - np.searchsorted(row, row)


def insert(table: np.ndarray, lines: np.ndarray) -> np.ndarray | None:
    """A copy of the filter with the marks of ``lines`` added; None if there is no room."""
    table, random = table.copy(), np.random.default_rng(1)
    mark, row = _mark_and_row(lines, len(table))
    for turn in range(_TURNS):
        if not len(row):
            return table
        order = np.argsort(row, kind="stable")
        mark, row = mark[order], row[order]
        nth = _nth_of_row(row)
        free = np.argsort(table[row] != 0, axis=1, kind="stable")
        fits = nth < (table[row] == 0).sum(axis=1)
        table[row[fits], free[fits, nth[fits]]] = mark[fits]
        mark, row, nth = mark[~fits], row[~fits], nth[~fits]
        if turn:
            # In each full row one of the waiting marks takes the place of another one.
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
            slot = random.integers(0, SLOTS, len(first))
            mark[first], table[row[first], slot] = table[row[first], slot], mark[first]
        row = _other_row(row, mark, len(table))
    return None


def remove(table: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A copy of the filter without one mark for each of ``lines``, all of which it holds."""
    table = table.copy()
    mark, row = _mark_and_row(lines, len(table))
    for turn in range(2):
        left = np.ones(len(row), bool)
        for i in range(len(row)):
            hit = np.flatnonzero(table[row[i]] == mark[i])
            if len(hit):
                table[row[i], hit[0]], left[i] = 0, False
        mark, row = mark[left], _other_row(row[left], mark[left], len(table))
    return table


def contains(table: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """False for lines that were never inserted, but for about one in 4,000."""
    mark, row = _mark_and_row(lines, len(table))
    return ((table[row] == mark[:, None]) | (table[_other_row(row, mark, len(table))] == mark[:, None])).any(axis=1)


def build(lines: np.ndarray) -> np.ndarray:
    """A filter of ``lines`` with room for about as many again."""
    rows = 1 << max(4, int(np.ceil(np.log2(max(1, len(lines)) / SLOTS * 1.5))))
    while (table := insert(np.zeros((rows, SLOTS), "uint16"), lines)) is None:
        rows *= 2
    return table


def _load(marks: bytes) -> np.ndarray:
    return np.frombuffer(marks, "uint16").reshape(-1, SLOTS)


def empty_index(spark: SparkSession, min_docs: int = 3, min_chars: int = 20, shards: int = 64) -> LineIndex:
    """An index without documents. A task updates one shard's filter, so choose ``shards`` for at
    most a few million shared lines each."""
    return LineIndex(spark.createDataFrame([], _COUNTS), spark.createDataFrame([], _FILTERS),
                     min_docs, min_chars, shards)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column, min_chars: int) -> Column:
    """For each line of a text ``line`` and ``line2``: hashes of the line in lower case without
    outer white space, NULL if it has fewer than ``min_chars`` characters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() also changes letters beyond A-Z, but is much faster where there are none.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    keys = F.transform(_lines(lower), lambda x: F.trim(x, F.lit(_WHITE_SPACE)))
    return F.transform(keys, lambda x: F.when(F.char_length(x) >= min_chars, F.struct(
        F.xxhash64(x).alias("line"), F.xxhash64(F.lit(1), x).alias("line2"))))


def _counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """In how many of ``docs`` each line occurs."""
    held = docs.select("doc_id", F.explode(F.array_distinct(_hashes(F.col("text"), min_chars))).alias("l"))
    return (held.filter("l is not null and doc_id is not null").groupBy("l.line", "l.line2")
            .agg(F.count_distinct("doc_id").alias("docs")))


def _changed(index: LineIndex, change: DataFrame) -> LineIndex:
    """The index with ``change`` (``line``, ``line2``, ``docs``) added to its counts."""
    both = stored(
        index.counts.select("line", "line2", F.col("docs").alias("before"), "docs").unionByName(
            change.select("line", "line2", F.lit(0).cast("long").alias("before"), "docs"))
        .groupBy("line", "line2").agg(F.sum("before").alias("before"), F.sum("docs").alias("docs")), "line_counts")
    shard = F.pmod("line2", F.lit(index.shards)).cast("int").alias("shard")
    counts = both.filter("docs > 0").select("line", "line2", "docs")
    had, has = F.col("before") >= index.min_docs, F.col("docs") >= index.min_docs
    crossing = both.filter(had != has).select(shard, "line", has.alias("enters"))

    def update(old: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        """The shard's new marks; NULL if it has no filter yet or no room in it."""
        if lines.empty:
            return old
        marks = None
        if len(old):
            table = remove(_load(old["marks"].iloc[0]), lines["line"][~lines["enters"]].to_numpy())
            table = insert(table, lines["line"][lines["enters"]].to_numpy())
            marks = None if table is None else table.tobytes()
        return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "marks": [marks]})

    updated = stored(index.filters.groupBy("shard").cogroup(crossing.groupBy("shard")).applyInPandas(
        update, _FILTERS), "line_filters")

    def rebuild(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "marks": [build(lines["line"].to_numpy()).tobytes()]})

    missing = updated.filter("marks is null").select("shard")
    shared = counts.filter(F.col("docs") >= index.min_docs).select(shard, "line")
    rebuilt = shared.join(missing, "shard", "left_semi").groupBy("shard").applyInPandas(rebuild, _FILTERS)
    filters = stored(updated.filter("marks is not null").unionByName(rebuilt), "line_filters")
    return replace(index, counts=counts, filters=filters)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` (``doc_id``, ``text``), none of which it holds yet."""
    return _changed(index, _counts(docs, index.min_chars))


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index without ``docs``, given with the texts that they were added with."""
    return _changed(index, _counts(docs, index.min_chars).withColumn("docs", -F.col("docs")))


def _marked(index: LineIndex, max_filter_bytes: int):
    """A function that keeps those of an array of hashes that have a mark in a filter.

    The filters go to every task. Beyond ``max_filter_bytes`` they stay where they are and all
    lines are looked up in the exact table.
    """
    size = index.filters.agg(F.sum(F.octet_length("marks"))).first()[0] or 0
    if size > max_filter_bytes:
        return lambda hashes: hashes
    tables = {row.shard: row.marks for row in index.filters.collect()}
    shipped, shards = index.filters.sparkSession.sparkContext.broadcast(tables), index.shards

    @F.pandas_udf(ArrayType(IntegerType()))
    def places(lines: pd.Series, lines2: pd.Series) -> pd.Series:
        if not len(lines):
            return pd.Series([], dtype=object)
        line, line2 = np.concatenate(list(lines)), np.concatenate(list(lines2))
        hit, shard = np.zeros(len(line), bool), line2 % shards
        order = np.argsort(shard, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(mine) and shard[mine[0]] in shipped.value:
                hit[mine] = contains(_load(shipped.value[shard[mine[0]]]), line[mine])
        return pd.Series([np.flatnonzero(x) for x in np.split(hit, np.cumsum(lines.map(len))[:-1])])

    return lambda hashes: F.transform(places(hashes["line"], hashes["line2"]), lambda i: F.get(hashes, i))


def drop_repeated_lines(index: LineIndex, docs: DataFrame, max_filter_bytes: int = 64 << 20,
                        salts: int = 32) -> DataFrame:
    """``docs``, which the index holds, with shared lines left in one document only.

    A line is compared in lower case (A-Z) and without outer white space. If it has
    ``min_chars`` characters and ``min_docs`` documents in the index, it stays in the document
    of ``docs`` with the largest ``doc_id`` that has it and goes from all others.

    Returns ``doc`` (a struct of the row), ``text`` (the lines left), ``n_lines`` (before) and
    ``n_dropped``. A NULL or empty text is one empty line. Rows without an id keep all their lines
    and do not count as documents. Rows with the same id are one document. Without documents
    the result is empty.
    """
    hashes = F.filter(F.array_distinct(_hashes(F.col("text"), index.min_chars)), lambda x: x.isNotNull())
    held = docs.filter("doc_id is not null").select("doc_id", hashes.alias("h"))
    marked = stored(held.select("doc_id", F.explode(_marked(index, max_filter_bytes)(F.col("h"))).alias("l"))
                    .select("doc_id", "l.*"), "marked_lines")
    shared = index.counts.filter(F.col("docs") >= index.min_docs).select("line", "line2")
    # A line may be in most documents, so what is known of it is copied for parts of them.
    last = (marked.groupBy("line", "line2").agg(F.max("doc_id").alias("last")).join(shared, ["line", "line2"])
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    dropped = (marked.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
               .join(last, ["line", "line2", "salt"]).filter("doc_id < last")
               .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("dropped")))
    both = F.arrays_zip(_lines(F.col("doc.text")).alias("text"),
                        _hashes(F.coalesce("doc.text", F.lit("")), index.min_chars)["line"].alias("line"))
    left = F.transform(F.filter(both, lambda x: x.line.isNull() | ~F.array_contains("dropped", x.line)),
                       lambda x: x.text)
    lines = F.when(F.col("dropped").isNull(), _lines(F.col("doc.text"))).otherwise(left)
    return (docs.select(F.struct(*docs.columns).alias("doc")).join(dropped, F.col("doc.doc_id") == F.col("of"), "left")
            .select("doc", lines.alias("lines"), F.size(_lines(F.col("doc.text"))).cast("long").alias("n_lines"))
            .select("doc", F.array_join("lines", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("lines")).alias("n_dropped")))
