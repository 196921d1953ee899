"""Typed readings from raw, headerless ``date,zip,temp`` CSV lines.

The parse is declared, never inferred: a line is valid when it has exactly three
comma-separated fields which, after trimming spaces, tabs and carriage returns, are a real
``yyyy-MM-dd`` date, a six-digit zip kept as text, and an integer temperature between -90
and 60. Every other line is invalid and gets a reason, so a loader can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of every field.
FIELD_TRIM = " \t\r"
MIN_TEMP, MAX_TEMP = -90, 60


def parse_weather_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``obs_date``, ``zip``, ``temp``, ``valid`` and ``reason`` to each line row.

    ``obs_date``, ``zip`` and ``temp`` are set only for valid lines; ``reason`` only for
    invalid ones. The parse runs in stages (split, trim, type, classify) so every field is
    split, trimmed and converted once per line.
    """
    trim_chars = F.lit(FIELD_TRIM)
    cols = lines.columns
    fields = lines.select(*cols, F.split(F.col(line_col), ",", -1).alias("_f"))
    trimmed = fields.select(
        *cols, F.size("_f").alias("_n"),
        (F.trim(F.col(line_col), trim_chars) == "").alias("_blank"),
        F.trim(F.get("_f", 0), trim_chars).alias("_d"),
        F.trim(F.get("_f", 1), trim_chars).alias("_z"),
        F.trim(F.get("_f", 2), trim_chars).alias("_t"))
    typed = trimmed.select(
        *cols, "_n", "_blank", "_z",
        F.col("_d").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$").alias("_d_ok"),
        F.try_to_date("_d", "yyyy-MM-dd").alias("_date"),
        F.col("_z").rlike(r"^[0-9]{6}$").alias("_z_ok"),
        F.col("_t").rlike(r"^-?[0-9]+$").alias("_t_ok"),
        F.col("_t").try_cast("long").alias("_temp"))
    reason = (
        F.when(F.col("_blank"), F.lit("blank line"))
        .when(F.col("_n") != 3, F.lit("field count"))
        .when(~F.col("_d_ok") | F.col("_date").isNull(), F.lit("bad date"))
        .when(~F.col("_z_ok"), F.lit("bad zip"))
        .when(~F.col("_t_ok") | F.col("_temp").isNull(), F.lit("bad temperature"))
        .when((F.col("_temp") < MIN_TEMP) | (F.col("_temp") > MAX_TEMP),
              F.lit("temperature out of range")))
    classified = typed.select(*cols, "_date", "_z", "_temp", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return classified.select(
        *cols,
        F.when(valid, F.col("_date")).alias("obs_date"),
        F.when(valid, F.col("_z")).alias("zip"),
        F.when(valid, F.col("_temp").cast("int")).alias("temp"),
        valid.alias("valid"), "reason")


def valid_readings(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, obs_date, zip, temp`` of the valid lines only."""
    return (parse_weather_lines(lines).where("valid")
            .select("file_name", "line_no", "obs_date", "zip", "temp"))
