"""Materialising sequences in training order.

Every sequence gets a global place from a keyed permutation: a Feistel network over the next
even number of bits, walked on while the result lies beyond the last sequence. The order needs
no sort of random keys and no table, and any place can be worked out alone. Records have a
fixed length and lie in numbered shards, so a trainer reads them in sequence and resumes at
any place by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import brief_shuffles, stored
from lakeshore.llm.tokenizing import END, ship_vocabulary, worker_tokenizer
from lakeshore.session import work_path

#: How many times, at most, shards are written; each time a part of them.
_WRITES = 4


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """The place of each ``index`` in a permutation of ``range(size)`` that ``key`` selects."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, "uint64").copy()
    beyond = np.ones(len(out), bool)
    while beyond.any():
        x = out[beyond]
        left, right = x >> half, x & mask
        for r in range(rounds):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2**64)
                     ) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[beyond] = (left << half) | right
        beyond = out >= np.uint64(size)
    return out.astype("int64")


def token_sequences(docs: DataFrame, tokenizer_dir: str, length: int) -> DataFrame:
    """Each document's ids with an end mark, in pieces of ``length``, as records: the number of
    ids and the ids, 16 bits each, filled up with end marks."""
    ship_vocabulary(docs.sparkSession, tokenizer_dir)

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(tokenizer.ids(text), END).astype("<u2")
                for piece, a in enumerate(range(0, len(ids), length)):
                    part = ids[a:a + length]
                    record = np.full(length + 1, END, "<u2")
                    record[0], record[1:len(part) + 1] = len(part), part
                    rows.append((doc_id, piece, len(part), record.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "n_tokens", "record"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, n_tokens int, record binary")


def write_training_order(docs: DataFrame, tokenizer_dir: str, key: int = 1, length: int = 256,
                         shard_rows: int = 50_000) -> tuple[DataFrame, str]:
    """Write all sequences in the order of ``key``; return where each went, and the folder.

    The table has ``doc_id``, ``piece``, ``n_tokens``, ``slot`` (the global place), ``shard``
    and ``position`` (the record's first byte in its shard). Empty and NULL texts are a
    sequence of one end mark; repeated rows are written once each. An empty table writes no
    shard. Files hold records of :func:`record_bytes` bytes.
    """
    spark = docs.sparkSession
    sequences = stored(token_sequences(docs, tokenizer_dir, length), "sequences")
    # A row's number is its place in its file after the rows of earlier files.
    placed = sequences.select("*", F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").agg(F.count("*").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    size = sequences.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    folder = work_path(spark, "training_order")
    shards = -(-size // shard_rows)
    ordered = (placed.join(F.broadcast(starts), "file")
               .withColumn("slot", slot(F.col("start") + F.col("row")))
               .withColumn("shard", F.floor(F.col("slot") / shard_rows)))
    # Only a part of the records is in a shuffle at any time, beside the stored ones and the shards.
    step = max(1, -(-shards // _WRITES))
    for first in range(0, shards, step):
        with brief_shuffles(spark):
            (ordered.filter(F.col("shard").between(first, first + step - 1))
             .select("shard", "slot", F.col("record").cast("string").alias("record"))
             .repartitionByRange(min(step, shards - first), "shard").sortWithinPartitions("shard", "slot")
             .select("shard", "record").write.mode("append").partitionBy("shard").text(folder))
    position = (F.col("slot") % shard_rows) * record_bytes(length)
    return ordered.select("doc_id", "piece", "n_tokens", "slot", "shard",
                          position.alias("position")), folder


def record_bytes(length: int) -> int:
    """A count, ``length`` ids and a line feed."""
    return 2 * (length + 1) + 1


def read_shard(folder: str, shard: int, length: int = 256, first: int = 0) -> Iterator[list[int]]:
    """The ids of a shard's sequences in order, one at a time, from the record numbered ``first``
    on. Nothing before it is read, and no Spark session is needed."""
    store, root = fs.FileSystem.from_uri(folder)
    files = store.get_file_info(fs.FileSelector(f"{root}/shard={shard}"))
    path, = (f.path for f in files if f.base_name.startswith("part-"))
    size = record_bytes(length)
    with store.open_input_file(path) as file:
        file.seek(first * size)
        while record := file.read(size):
            ids = np.frombuffer(record[:-1], "<u2")
            yield ids[1:ids[0] + 1].tolist()
