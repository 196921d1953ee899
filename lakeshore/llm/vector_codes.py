"""Vectors compressed to a few bytes by product quantisation, in exact integer arithmetic.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in its part's codebook. Codebooks are fitted by rounds of assigning all parts and
moving each entry to the mean of its parts.

The parts of a stored chunk of vectors are sorted along a Hilbert curve and laid out in
flat blocks, each with the smallest and largest value per component and the sums. In a round,
the distances between a block's box and the entries leave a shortlist. With one entry left the
block's sums are used as they are; else only the shortlist is compared with the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from lakeshore.llm.storage import stored

_BLOCK = 64
_CHUNK_VALUES = 1 << 19
_CURVE_BITS = 4
#: Squared distances of larger components would not fit in 64 bits.
_LARGEST = 1 << 26


class Blocks(NamedTuple):
    """One part of all vectors of a chunk. ``order`` has the vector of each sorted place."""

    order: np.ndarray
    values: np.ndarray
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The places of ``points`` along a Hilbert curve through their bounding box."""
    n, dims = points.shape
    low, high = points.min(axis=0), points.max(axis=0)
    x = ((points - low) * ((1 << _CURVE_BITS) - 1) // np.maximum(high - low, 1)).T.copy()
    bit = 1 << (_CURVE_BITS - 1)
    while bit > 1:
        below = bit - 1
        for i in range(dims):
            up = (x[i] & bit) > 0
            swap = np.where(up, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(up, below, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros(n, x.dtype), 1 << (_CURVE_BITS - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    # Sorted by the highest bit of each dimension in turn, then by the next one.
    keys = [(x[i] >> b) & 1 for b in reversed(range(_CURVE_BITS)) for i in range(dims)]
    packed = np.packbits(np.array(keys, dtype="uint8"), axis=0)
    return np.lexsort(packed[::-1])


def blocks_of(values: np.ndarray) -> Blocks:
    """Sort one part of a chunk's vectors and summarise its blocks."""
    order = hilbert_order(values)
    values = values[order]
    starts = np.arange(0, len(values), _BLOCK)
    return Blocks(order, values, np.diff(np.append(starts, len(values))), *(
        f.reduceat(values, starts, axis=0) for f in (np.minimum, np.maximum, np.add)))


def shortlists(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """For each block and entry, whether the entry may be the nearest one of a part in it."""
    low, high = blocks.low[:, None] - book, blocks.high[:, None] - book
    outside = np.maximum(np.maximum(low, -high), 0)
    nearest = (outside ** 2).sum(axis=2)
    furthest = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
    return nearest <= furthest.min(axis=1, keepdims=True)


def assign(values: np.ndarray, count: np.ndarray, listed: np.ndarray,
           book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of each part, and its squared distance."""
    best = np.full(len(values), np.iinfo("int64").max)
    code = np.zeros(len(values), "int64")
    for entry in np.flatnonzero(listed.any(axis=0)):
        rows = np.flatnonzero(np.repeat(listed[:, entry], count))
        distance = ((values[rows] - book[entry]) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], code[rows[closer]] = distance[closer], entry
    return code, best


def _unpack(row, parts: int) -> list[Blocks]:
    """The blocks of a stored chunk; boxes and sums are stored beside the values."""
    n, width = row.size, row.width
    values = np.frombuffer(row.part_values, row.kind).reshape(parts, n, width).astype("int64")
    order = np.frombuffer(row.part_order, "int32").reshape(parts, n)
    boxes = np.frombuffer(row.boxes, "int64").reshape(parts, 3, -1, width)
    count = np.diff(np.append(np.arange(0, n, _BLOCK), n))
    return [Blocks(order[p], values[p], count, *boxes[p]) for p in range(parts)]


_CHUNK = StructType([
    StructField("size", IntegerType()),
    StructField("width", IntegerType()), StructField("kind", StringType()),
    StructField("part_values", BinaryType()), StructField("part_order", BinaryType()),
    StructField("boxes", BinaryType())])


def _chunks(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """The vectors in integers, as rows of sorted blocks, with the ``row`` of each vector."""
    schema = StructType([*_CHUNK.fields, StructField("rows", ArrayType(vectors.schema["row"].dataType))])

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.floor(np.stack(batch["vector"].to_numpy()).astype("float64") * scale)
            if np.abs(x).max() > _LARGEST:
                raise ValueError(f"components above {_LARGEST // scale} are too large for exact distances")
            x = x.astype("int64")
            rows, width = max(_BLOCK, _CHUNK_VALUES // x.shape[1]), x.shape[1] // parts
            for at in range(0, len(x), rows):
                piece = x[at:at + rows]
                blocks = [blocks_of(piece[:, p * width:(p + 1) * width]) for p in range(parts)]
                kind = "int16" if np.abs(piece).max() < 1 << 15 else "int32"
                yield pd.DataFrame([(
                    len(piece), width, kind,
                    np.stack([b.values for b in blocks]).astype(kind).tobytes(),
                    np.stack([b.order for b in blocks]).astype("int32").tobytes(),
                    np.stack([np.stack([b.low, b.high, b.total]) for b in blocks]).tobytes(),
                    batch["row"].tolist()[at:at + rows])], columns=schema.names)

    return stored(vectors.mapInPandas(build, schema), "vector_blocks")


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean, rounded down, of the parts that are nearest to it."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), "int64")
        for batch in batches:
            for row in batch.itertuples(index=False):
                for p, blocks in enumerate(_unpack(row, parts)):
                    listed = shortlists(blocks, books[p])
                    sure = listed.sum(axis=1) == 1
                    only = listed[sure].argmax(axis=1)
                    np.add.at(total[p, :, :width], only, blocks.total[sure])
                    np.add.at(total[p, :, width], only, blocks.count[sure])
                    open_values = blocks.values[np.repeat(~sure, blocks.count)]
                    code, _ = assign(open_values, blocks.count[~sure], listed[~sure], books[p])
                    for entry in np.unique(code):
                        mine = code == entry
                        total[p, entry] += np.append(open_values[mine].sum(axis=0), mine.sum())
        place = np.arange(total.size)
        yield pd.DataFrame({"place": place, "total": total.ravel()})

    found = chunks.drop("rows").mapInPandas(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), "int64")
    for row in found.collect():  # As many rows as the codebooks have numbers.
        total[row.place] = row.total
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def quantise(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array by part, entry and component.

    Components become the integers ``floor(scale * x)``. Codebooks start as the parts of the
    vectors with the ``entries`` smallest ids. The table has, for each vector, ``row`` (a struct
    of the other columns), ``codes`` (the entry of each part, from 0) and ``error`` (the squared
    distances summed over the parts); equally near entries go to the lower number.

    Vectors that are NULL, empty or hold NULL or non-finite components are left out. The others
    must have one length, a multiple of ``parts``, and components of at most 2**26 / ``scale``;
    anything else is an error. Repeated rows count as often as they occur. Rows without an id
    come last in the choice of the first entries. Without vectors both results are empty.
    """
    v = F.col(vector_col)
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    clean = vectors.filter(usable).select(
        F.struct(*[c for c in vectors.columns if c != vector_col]).alias("row"), v.alias("vector"))
    schema = StructType([clean.schema["row"], StructField("codes", ArrayType(IntegerType())),
                         StructField("error", LongType())])
    first = clean.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), "int64")
    chunks = _chunks(clean, parts, scale)
    start = np.floor(np.array([r.vector for r in first], "float64") * scale).astype("int64")
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(chunks, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples(index=False):
                codes, error = np.zeros((chunk.size, parts), "int32"), np.zeros(chunk.size, "int64")
                for p, blocks in enumerate(_unpack(chunk, parts)):
                    code, distance = assign(blocks.values, blocks.count, shortlists(blocks, books[p]), books[p])
                    codes[blocks.order, p] = code
                    error[blocks.order] += distance
                yield pd.DataFrame({"row": list(chunk.rows), "codes": list(codes), "error": error})

    return chunks.mapInPandas(encode, schema), books
