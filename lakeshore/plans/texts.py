"""Text corpora: word counts over whole documents, and lines of plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import work_path
from lakeshore.sources.formats import read_text_lines, write_text_lines
from lakeshore.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word, words being the pieces between single spaces and line
    breaks (empty pieces, case and punctuation kept). Counting is a partial-then-final
    aggregate, so frequent words are combined before the shuffle."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    words = docs.select(F.explode(F.split("text", "[ \n]", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM documents
  WHERE text IS NOT NULL) GROUP BY word
"""


def corpus_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All texts written as plain text files and read back by line: how often each line occurs."""
    path = f"{out_dir or work_path(spark, 'corpus_text')}/lines"
    write_text_lines(read_table(spark, data_dir, "documents").where(F.col("text").isNotNull()), "text", path)
    return read_text_lines(spark, path).groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))


CORPUS_TEXT_ROUNDTRIP_SQL = """
SELECT line, count(*) AS n
FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL) GROUP BY line
"""
