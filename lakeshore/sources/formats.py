"""Text and row-file formats with declared schemas: delimited text, JSON lines and XML.

Readers never infer a schema: the caller's schema is applied by position (delimited) or
by name (JSON, XML). Timestamps are written with microseconds and a zone offset, so they
read back as the same instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited text, one line per row, NULL as an empty field. Outer spaces
    of a field are part of it."""
    (df.write.option("header", False).option("sep", sep).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType,
                   sep: str = ",") -> DataFrame:
    """Headerless delimited text typed by position with ``schema``; lines that do not fit
    the schema fail the read instead of silently becoming NULLs."""
    return (spark.read.schema(schema).option("header", False).option("sep", sep)
            .option("nullValue", "").option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def write_text_lines(df: DataFrame, col: str, path: str) -> None:
    """Plain UTF-8 text files, one line per row of the string column ``col``. A newline inside a
    value starts another line."""
    df.select(col).write.option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``). Only newlines end a line: carriage returns, which
    Spark would take for line ends too, stay in the text."""
    return spark.read.option("lineSep", "\n").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str | None = None) -> None:
    (df.write.format("xml").option("rowTag", row_tag)
     .option("rootTag", root_tag or f"{row_tag}s")
     .option("timestampFormat", TIMESTAMP_FORMAT).save(path))


def read_xml(spark: SparkSession, path: str, schema: StructType, row_tag: str) -> DataFrame:
    return (spark.read.format("xml").schema(schema).option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", False)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST").load(path))


def compare_copy(original: DataFrame, copy: DataFrame) -> tuple[int, bool]:
    """The rows of ``copy``, and whether they are those of ``original`` with the same
    multiplicities. One pass: each distinct row counts up on one side and down on the other."""
    sides = original.withColumn("_copy", F.lit(0)).unionByName(copy.withColumn("_copy", F.lit(1)))
    balance = sides.groupBy(*original.columns).agg(F.sum("_copy").alias("copied"), F.count(F.lit(1)).alias("all"))
    rows, same = balance.agg(F.sum("copied"), F.every(F.col("all") == 2 * F.col("copied"))).first()
    return rows or 0, same is not False
