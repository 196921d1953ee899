"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before
kept; :func:`run` writes each stage's result and rereads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.mixing import mixed_documents
from lakeshore.llm.near_dedup import near_duplicates
from lakeshore.llm.packing import pack_documents
from lakeshore.llm.quality import divergence_quality
from lakeshore.llm.storage import stored
from lakeshore.llm.toxicity import fit_field, labelled_sample, score_toxicity
from lakeshore.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row`` number, and the same with it in place of their ids, which
    may be missing or repeated."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    return rows, rows.withColumn("doc_id", F.col("row")).drop("row")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose ``row`` is in ``kept``."""
    return rows.join(kept, "row", "left_semi").drop("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are likelier toxic than not."""
    field = fit_field(*labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, field).filter("toxic_score < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that do not read like their language."""
    rows, by_row = _numbered(docs)
    return _only(rows, divergence_quality(by_row).filter("kept").select(F.col("doc_id").alias("row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows, by_row = _numbered(docs)
    groups = near_duplicates(by_row).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    return _only(rows, rows.select("row", "doc_id").join(groups, "row").groupBy("component_id")
                 .agg(first.alias("first")).select("first.row"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken, and repeated, so that the sources meet their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
