"""Storage jobs over the domain tables: text and columnar round trips, time-partitioned
event folders, monthly reloads, retention, compaction, bulk loads and bucketed joins.

Every job writes into a new folder below the shared working folder and reads its result
back, so the returned DataFrame is the stored table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import in_month, month_id, utc_date, utc_instant
from lakeshore.session import table_name, work_path
from lakeshore.sources import layout
from lakeshore.sources.formats import (compare_copy, read_delimited, read_json_lines,
                                       read_xml, write_delimited, write_json_lines, write_xml)
from lakeshore.sources.tables import read_table


def quotes_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily quotes as headerless TSV and read them back by a declared positional
    schema (no inference; NULL is an empty field)."""
    q = read_table(spark, data_dir, "daily_quotes")
    path = work_path(spark, "quotes_tsv")
    write_delimited(q, path, sep="\t")
    return read_delimited(spark, path, q.schema, sep="\t")


QUOTES_TSV_ROUNDTRIP_SQL = "SELECT * FROM daily_quotes"


def events_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write app events as JSON lines (microsecond timestamps) and read them back with the
    declared schema."""
    e = read_table(spark, data_dir, "app_events")
    path = work_path(spark, "events_json")
    write_json_lines(e, path)
    return read_json_lines(spark, path, e.schema)


EVENTS_JSON_ROUNDTRIP_SQL = "SELECT * FROM app_events"


def suppliers_xml_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write suppliers as ``<supplier>`` XML records and read them back with the declared
    schema; surrounding spaces and special characters survive."""
    s = read_table(spark, data_dir, "delivery_suppliers")
    path = work_path(spark, "suppliers_xml")
    write_xml(s, path, row_tag="supplier")
    return read_xml(spark, path, s.schema, row_tag="supplier")


SUPPLIERS_XML_ROUNDTRIP_SQL = "SELECT * FROM delivery_suppliers"


def columnar_copies(deliveries: DataFrame, base: str) -> dict[str, DataFrame]:
    """``deliveries`` stored as Parquet (zstd), ORC and Avro below ``base``, by format.

    Files are sorted by delivery date, so the smallest and largest dates that Parquet and ORC
    keep let a read of some days skip most of the data.
    """
    spark = deliveries.sparkSession
    avro = "org.apache.spark.sql.avro.AvroFileFormat"
    ordered = deliveries.repartitionByRange("delivery_date").sortWithinPartitions("delivery_date")
    ordered.write.option("compression", "zstd").parquet(f"{base}/parquet")
    ordered.write.orc(f"{base}/orc")
    ordered.write.format(avro).save(f"{base}/avro")
    return {"parquet": spark.read.parquet(f"{base}/parquet"), "orc": spark.read.orc(f"{base}/orc"),
            "avro": spark.read.format(avro).schema(deliveries.schema).load(f"{base}/avro")}


def columnar_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deliveries in three formats, read each copy back, and report its row count and
    whether it equals the input, as a whole and when only the last 30 days are read."""
    d = read_table(spark, data_dir, "deliveries")
    recent = F.col("delivery_date") > F.lit(d.agg(F.date_sub(F.max("delivery_date"), 30)).first()[0])
    expected = d.where(recent).count()
    rows = []
    for name, copy in columnar_copies(d, work_path(spark, "deliveries_columnar")).items():
        count, same = compare_copy(d, copy)
        rows.append((name, count, same and copy.where(recent).count() == expected))
    return spark.createDataFrame(rows, "format string, rows bigint, same boolean")


COLUMNAR_ROUNDTRIP_SQL = """
SELECT f AS format, (SELECT count(*) FROM deliveries) AS rows, true AS same
FROM (VALUES ('avro'), ('orc'), ('parquet')) t(f)
"""


def events_by_day_layout(spark: SparkSession, data_dir: str, start: str = "2024-04-01",
                         end: str = "2024-04-08") -> DataFrame:
    """Store events in one folder per UTC event day; read ``[start, end)`` stated on
    event_time only, which prunes to the matching day folders."""
    path = work_path(spark, "events_by_day")
    layout.write_by_day(read_table(spark, data_dir, "app_events"), path, "event_time")
    return layout.read_time_range(spark, path, "event_time", utc_instant(start),
                                  utc_instant(end))


EVENTS_BY_DAY_LAYOUT_SQL = """
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM app_events
WHERE event_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2024-04-08 00:00:00+00'
"""


def daily_quotes_overwrite(spark: SparkSession, data_dir: str, month: int = 201006) -> DataFrame:
    """Load quotes into a month-partitioned table, then reload one month twice with
    dynamic partition overwrite: only that month is replaced, and the rerun is a no-op."""
    q = read_table(spark, data_dir, "daily_quotes").withColumn("month_id",
                                                                month_id("trade_date"))
    path = work_path(spark, "quotes_by_month")
    q.hint("rebalance", "month_id").write.partitionBy("month_id").parquet(path)
    reload = q.where(in_month("trade_date", month)).distinct()
    staged = work_path(spark, "quotes_reload")
    reload.write.parquet(staged)
    for _ in range(2):
        layout.overwrite_partitions(spark.read.parquet(staged), path, ["month_id"])
    return spark.read.parquet(path).select(*q.columns)


DAILY_QUOTES_OVERWRITE_SQL = """
WITH q AS (SELECT *, CAST(year(trade_date) * 100 + month(trade_date) AS INTEGER) AS month_id
           FROM daily_quotes)
SELECT * FROM q WHERE month_id <> 201006
UNION ALL
SELECT DISTINCT * FROM q WHERE month_id = 201006
"""


def events_retention(spark: SparkSession, data_dir: str, as_of: str = "2024-06-01",
                     keep_days: int = 30) -> DataFrame:
    """Keep the last ``keep_days`` days of a day-partitioned event table by dropping
    older partitions whole (catalog partition drop, no row rewrite)."""
    import datetime as dt

    e = read_table(spark, data_dir, "app_events").withColumn("event_date",
                                                              utc_date("event_time"))
    name = table_name("events_by_day")
    e.hint("rebalance", "event_date").write.format("parquet").partitionBy("event_date").saveAsTable(name)
    keep_from = (dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days)).isoformat()
    layout.drop_partitions_before(spark, name, "event_date", keep_from)
    return spark.table(name).select(*e.columns)


EVENTS_RETENTION_SQL = """
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM app_events
WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2024-05-02'
"""


def events_compaction(spark: SparkSession, data_dir: str, small_files: int = 64,
                      rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact a fragmented event table into few large files sorted by (user, time, id).

    The fragmented copy (at least ``small_files`` files, and several for each one that
    compaction leaves, as after many small appends) is written first; compaction writes a new folder and never touches the one it reads.
    """
    e = read_table(spark, data_dir, "app_events")
    src = work_path(spark, "events_fragmented")
    e.repartition(max(small_files, 4 * math.ceil(e.count() / rows_per_file))).write.parquet(src)
    dst = work_path(spark, "events_compacted")
    layout.compact(spark.read.parquet(src), dst,
                   [F.col("user_id").asc_nulls_first(), F.col("event_time"), F.col("event_id")],
                   rows_per_file)
    return spark.read.parquet(dst)


EVENTS_COMPACTION_SQL = "SELECT * FROM app_events"


def deliveries_bucketed_join(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Store deliveries and item prices bucketed by item id (16 buckets, sorted), then
    equi-join them: both sides are already co-partitioned, so the join has no shuffle."""
    d = save_bucketed_copy(spark, read_table(spark, data_dir, "deliveries"), "product_id",
                           buckets, "deliveries_bucketed")
    p = save_bucketed_copy(spark, read_table(spark, data_dir, "item_prices"), "item_id",
                           buckets, "item_prices_bucketed")
    # Both sides are large at scale; the merge hint keeps the bucketed sort-merge join
    # even when one side is small enough to broadcast.
    return d.hint("merge").join(p, d["product_id"] == p["item_id"]).select(
        "delivery_id", "product_id", "delivery_date", p["price"], p["actual_date"])


def save_bucketed_copy(spark: SparkSession, df: DataFrame, key: str, buckets: int,
                       prefix: str) -> DataFrame:
    """Store ``df`` as a new catalog table (named from ``prefix``) bucketed on ``key``."""
    return layout.save_bucketed(df, table_name(prefix), key, buckets)


DELIVERIES_BUCKETED_JOIN_SQL = """
SELECT d.delivery_id, d.product_id, d.delivery_date, p.price, p.actual_date
FROM deliveries d JOIN item_prices p ON d.product_id = p.item_id
"""
