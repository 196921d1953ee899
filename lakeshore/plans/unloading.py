"""Unloading at the docks: each delivery's window after all rebookings, how punctual suppliers are,
and how many docks a day needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import day_start_utc, month_id, utc_date
from lakeshore.sources.tables import read_table


def final_windows(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct delivery with ``opens`` and ``closes``, the ends of the window of its last
    change, or of its own window if it was never changed. Reversed windows are swapped."""
    last = changes.groupBy("delivery_id").agg(
        F.max(F.struct("change_id", "changed_at", "slot_from", "slot_to")).alias("last"))
    own = F.struct("slot_from", "slot_to")
    slot = F.when(F.col("last").isNull(), own).otherwise(F.struct("last.slot_from", "last.slot_to"))
    return (deliveries.distinct().join(last, "delivery_id", "left").withColumn("slot", slot)
            .withColumns({"opens": F.least("slot.slot_from", "slot.slot_to"),
                          "closes": F.greatest("slot.slot_from", "slot.slot_to")})
            .drop("last", "slot"))


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_windows(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "slot_changes"))


# DuckDB: the same windows, in UTC without a zone.
FINAL_WINDOWS_SQL = """
WITH final AS (
  SELECT DISTINCT delivery_id, slot_from, slot_to FROM slot_changes
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY change_id DESC, changed_at DESC,
                             slot_from DESC, slot_to DESC) = 1),
windows AS (
  SELECT d.*, CASE WHEN f.delivery_id IS NULL THEN d.slot_from ELSE f.slot_from END AT TIME ZONE 'UTC' AS a,
         CASE WHEN f.delivery_id IS NULL THEN d.slot_to ELSE f.slot_to END AT TIME ZONE 'UTC' AS b
  FROM (SELECT DISTINCT * FROM deliveries) d LEFT JOIN final f USING (delivery_id))
"""


def supplier_delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, deliveries and those whose final window opens on the delivery date."""
    on_day = F.coalesce(utc_date("opens") == F.col("delivery_date"), F.lit(False))
    return (_windows(spark, data_dir).groupBy("supplier_id", month_id("delivery_date").alias("month_id"))
            .agg(F.count("*").alias("deliveries"), F.count_if(on_day).alias("punctual"))
            .withColumn("punctual_share", F.col("punctual") / F.col("deliveries")))


SUPPLIER_DELIVERY_PUNCTUALITY_SQL = FINAL_WINDOWS_SQL + """
SELECT supplier_id, CAST(year(delivery_date) * 100 + month(delivery_date) AS INTEGER) AS month_id,
       count(*) AS deliveries, count(*) FILTER (WHERE CAST(least(a, b) AS DATE) = delivery_date) AS punctual,
       count(*) FILTER (WHERE CAST(least(a, b) AS DATE) = delivery_date) / count(*) AS punctual_share
FROM windows GROUP BY 1, 2
"""


def most_open_by_day(windows: DataFrame) -> DataFrame:
    """Per UTC day, how many windows from ``opens`` up to ``closes`` are open on it, the most that
    are at one moment (``docks``), and the first such moment.

    Windows are cut at midnight, and what opens or closes at the same moment is summed first. So a
    day is scanned by itself, and its scan is as long as it has different moments.
    """
    last_moment = F.timestamp_micros(F.unix_micros("closes") - 1)
    days = windows.where("opens < closes").select("opens", "closes", F.explode(
        F.sequence(utc_date("opens"), utc_date(last_moment))).alias("day"))
    start = F.greatest("opens", day_start_utc("day"))
    end = F.least("closes", day_start_utc(F.date_add("day", 1)))
    steps = F.array(F.struct(start.alias("moment"), F.lit(1).alias("step")),
                    F.struct(end.alias("moment"), F.lit(-1).alias("step")))
    moments = (days.select("day", F.inline(steps)).groupBy("day", "moment")
               .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("opened")))
    so_far = Window.partitionBy("day").orderBy("moment")
    return (moments.withColumn("docks", F.sum("step").over(so_far)).groupBy("day")
            .agg(F.sum("opened").alias("deliveries"), F.max("docks").alias("docks"),
                 F.min_by("moment", F.struct(-F.col("docks"), "moment")).alias("peak_from")))


def docks_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most deliveries that are unloaded at the same moment of each day."""
    return most_open_by_day(_windows(spark, data_dir))


DOCKS_NEEDED_SQL = FINAL_WINDOWS_SQL + """
, days AS (SELECT unnest(generate_series(date_trunc('day', least(a, b)), greatest(a, b) - INTERVAL 1 MICROSECOND,
                                         INTERVAL 1 DAY)) AS day, least(a, b) AS s, greatest(a, b) AS e
           FROM windows WHERE a <> b),
cut AS (SELECT day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM days),
open AS (SELECT m.day, m.s, count(*) AS n FROM (SELECT DISTINCT day, s FROM cut) m
         JOIN cut c ON c.day = m.day AND c.s <= m.s AND m.s < c.e GROUP BY ALL)
SELECT CAST(day AS DATE) AS day, (SELECT count(*) FROM cut WHERE cut.day = open.day) AS deliveries,
       max(n) AS docks, arg_min(s, (-n, s)) AT TIME ZONE 'UTC' AS peak_from
FROM open GROUP BY open.day
"""
