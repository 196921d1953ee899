"""The operators applied to whole tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import html_text, language_model, mixing, near_dedup, nearest, packing, quality
from lakeshore.llm import line_dedup, toxicity, training_order, vector_codes
from lakeshore.llm.storage import stored
from lakeshore.sources.tables import read_table


def _fold(n: int) -> Column:
    """Whether a document is in the ``n``-th fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == n, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict by distribution divergence for every document."""
    return quality.divergence_quality(read_table(spark, data_dir, "documents"))


def document_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences, written in a keyed random order; where each went."""
    docs = read_table(spark, data_dir, "documents")
    return training_order.write_training_order(docs, os.environ["TOKENIZER_DIR"])[0]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    field = toxicity.fit_field(*toxicity.labelled_sample(
        docs.filter(~_fold(0)), read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, field).select(
        "doc_id", _fold(0).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by the word pairs that they share."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  os.environ["TOKENIZER_DIR"])


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_language(docs, ~_fold(1)).withColumn(
        "held_out", _fold(1))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return nearest.top_products(read_table(spark, data_dir, "embeddings"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that later documents repeat, as a digest."""
    docs = read_table(spark, data_dir, "documents")
    index = line_dedup.add_documents(line_dedup.empty_index(spark), docs)
    return line_dedup.drop_repeated_lines(index, docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes_by_label(spark: SparkSession, data_dir: str, salts: int = 32) -> DataFrame:
    """Eight-part codes of every vector, with the error of all vectors of its label."""
    found, books = vector_codes.quantise(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(found.select(
        "row.vec_id", "row.label", F.concat_ws("", F.transform("codes", lambda c: F.lpad(
            F.lower(F.hex(c)), 2, "0"))).alias("code"), "error"), "vector_codes")
    # A label may hold most of the vectors, so each one's total is copied for parts of them.
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(salts))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")) & (part == F.col("salt"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
