"""Deliveries from suppliers: supplier joins of every kind, monthly reports, busy
periods, per-pallet rows, profiles, data-vault tables and join-size estimates.

One supplier holds a large share of the deliveries. Per-supplier figures are aggregates
with map-side partial steps, and the one ordered scan per supplier (merging unloading
windows) is computed in day slices so that supplier is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import date_lit, day_start_utc, in_month, month_id, utc_date
from lakeshore.operators.modelling import vault_hub, vault_link
from lakeshore.operators.scan import keyed_interval_islands
from lakeshore.session import table_name, work_path
from lakeshore.sources.storage import save_table, store_parquet
from lakeshore.sources.tables import read_table


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def _suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_suppliers")


def _amount() -> F.Column:
    return F.col("quantity").cast("long") * F.col("price").cast("long")


def deliveries_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivery with its supplier's name and country (left join)."""
    d = _deliveries(spark, data_dir).distinct()
    s = _suppliers(spark, data_dir).select("supplier_id", "name", "country")
    return d.join(s, "supplier_id", "left").select("delivery_id", "supplier_id",
                                                   "delivery_date", "name", "country")


DELIVERIES_WITH_SUPPLIERS_SQL = """
SELECT d.delivery_id, d.supplier_id, d.delivery_date, s.name, s.country
FROM (SELECT DISTINCT * FROM deliveries) d LEFT JOIN delivery_suppliers s
  ON d.supplier_id = s.supplier_id
"""


def suppliers_delivery_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery counts for every supplier id in either table (full outer join of the
    supplier table with per-supplier counts)."""
    counts = (_deliveries(spark, data_dir).distinct().groupBy("supplier_id")
              .agg(F.count(F.lit(1)).alias("deliveries")))
    s = _suppliers(spark, data_dir).select("supplier_id", "name", F.lit(True).alias("known"))
    return (s.join(counts, "supplier_id", "full")
            .select("supplier_id", "name", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries")))


SUPPLIERS_DELIVERY_OUTER_SQL = """
WITH c AS (SELECT supplier_id, count(*) AS n FROM (SELECT DISTINCT * FROM deliveries)
           GROUP BY supplier_id)
SELECT coalesce(s.supplier_id, c.supplier_id) AS supplier_id, s.name,
       s.supplier_id IS NOT NULL AS known, coalesce(c.n, 0) AS deliveries
FROM delivery_suppliers s FULL JOIN c ON s.supplier_id = c.supplier_id
"""


def inactive_suppliers(spark: SparkSession, data_dir: str, period_start: str = "2021-03-01",
                       period_end: str = "2021-04-01") -> DataFrame:
    """Suppliers without any delivery in ``[period_start, period_end)`` (anti join against
    the period's deliveries; the date filter reaches the scan)."""
    d = _deliveries(spark, data_dir).where(
        (F.col("delivery_date") >= date_lit(period_start))
        & (F.col("delivery_date") < date_lit(period_end)))
    return (_suppliers(spark, data_dir).join(d.select("supplier_id"), "supplier_id", "left_anti")
            .select("supplier_id", "name"))


INACTIVE_SUPPLIERS_SQL = """
SELECT supplier_id, name FROM delivery_suppliers s WHERE NOT EXISTS (
  SELECT 1 FROM deliveries d WHERE d.supplier_id = s.supplier_id
    AND d.delivery_date >= DATE '2021-03-01' AND d.delivery_date < DATE '2021-04-01')
"""


def top_supplier_of_month(spark: SparkSession, data_dir: str, month: int = 202011) -> DataFrame:
    """Suppliers with the month's largest delivered amount, all ties kept.

    The month's per-supplier amounts are compared with their maximum, computed as a
    scalar subquery (one small aggregate, no join to the rows).
    """
    d = _deliveries(spark, data_dir).distinct().where(in_month("delivery_date", month))
    amounts = d.groupBy("supplier_id").agg(F.coalesce(F.sum(_amount()), F.lit(0))
                                           .alias("amount"))
    top = amounts.where(F.col("amount") == amounts.select(F.max("amount")).scalar())
    return (top.join(_suppliers(spark, data_dir).select("supplier_id", "name"),
                     "supplier_id", "left")
            .select("supplier_id", "name", F.lit(month).cast("int").alias("month_id"), "amount"))


TOP_SUPPLIER_OF_MONTH_SQL = """
WITH a AS (SELECT supplier_id, CAST(coalesce(sum(CAST(quantity AS BIGINT) * price), 0) AS BIGINT)
                  AS amount
           FROM (SELECT DISTINCT * FROM deliveries)
           WHERE year(delivery_date) * 100 + month(delivery_date) = 202011 GROUP BY supplier_id)
SELECT a.supplier_id, s.name, 202011 AS month_id, a.amount FROM a
LEFT JOIN delivery_suppliers s ON a.supplier_id = s.supplier_id
WHERE a.amount = (SELECT max(amount) FROM a)
"""


def suppliers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose total amount exceeds the mean total over delivering suppliers."""
    totals = (_deliveries(spark, data_dir).distinct().groupBy("supplier_id")
              .agg(F.coalesce(F.sum(_amount()), F.lit(0)).alias("amount")))
    return totals.where(F.col("amount") > totals.select(F.avg("amount")).scalar())


SUPPLIERS_ABOVE_AVERAGE_SQL = """
WITH t AS (SELECT supplier_id, CAST(coalesce(sum(CAST(quantity AS BIGINT) * price), 0) AS BIGINT)
                  AS amount FROM (SELECT DISTINCT * FROM deliveries) GROUP BY supplier_id)
SELECT supplier_id, amount FROM t WHERE amount > (SELECT avg(amount) FROM t)
"""


def max_odd_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest square of an odd delivered quantity (64-bit), NULL when there is none."""
    q = F.col("quantity").cast("long")
    return (_deliveries(spark, data_dir).where(q % 2 != 0)
            .agg(F.max(q * q).alias("max_odd_square")))


MAX_ODD_SQUARE_SQL = """
SELECT max(CAST(quantity AS BIGINT) * quantity) AS max_odd_square FROM deliveries
WHERE quantity % 2 <> 0
"""


def _monthly(d: DataFrame, keys: list) -> DataFrame:
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"),
        F.coalesce(F.sum(_amount()), F.lit(0)).alias("amount"))


def supplier_monthly_mart(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Reporting table of deliveries per supplier country and month, written as a table.

    Unknown suppliers and suppliers without a country both report under country NULL.
    """
    d = (_deliveries(spark, data_dir).distinct()
         .join(_suppliers(spark, data_dir).select("supplier_id", "country"), "supplier_id",
               "left")
         .withColumn("month_id", month_id("delivery_date")))
    mart = _monthly(d, ["country", "month_id"])
    return store_parquet(mart, out_dir or work_path(spark, "supplier_monthly_mart"))


SUPPLIER_MONTHLY_MART_SQL = """
SELECT s.country, CAST(year(d.delivery_date) * 100 + month(d.delivery_date) AS INTEGER) AS month_id,
       count(*) AS deliveries, count(DISTINCT d.supplier_id) AS suppliers,
       CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(d.quantity AS BIGINT) * d.price), 0) AS BIGINT) AS amount
FROM (SELECT DISTINCT * FROM deliveries) d
LEFT JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id GROUP BY 1, 2
"""


def stored_supplier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per supplier saved as a named table, then queried by name in SQL."""
    d = _deliveries(spark, data_dir).distinct().withColumn("month_id", month_id("delivery_date"))
    monthly = _monthly(d, ["supplier_id", "month_id"]).drop("suppliers")
    name = table_name("supplier_month")
    save_table(monthly, name)
    return spark.sql(f"SELECT supplier_id, month_id, deliveries, units, amount FROM {name}")


STORED_SUPPLIER_MONTH_SQL = """
SELECT supplier_id, CAST(year(delivery_date) * 100 + month(delivery_date) AS INTEGER) AS month_id,
       count(*) AS deliveries, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * price), 0) AS BIGINT) AS amount
FROM (SELECT DISTINCT * FROM deliveries) GROUP BY 1, 2
"""


def merge_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, unloading windows merged into disjoint busy periods.

    Reversed windows are swapped; windows that overlap or touch merge transitively. The
    running reach is computed in day slices per supplier, so the large supplier is
    spread over many tasks.
    """
    d = _deliveries(spark, data_dir).select(
        "supplier_id", F.least("slot_from", "slot_to").alias("s"),
        F.greatest("slot_from", "slot_to").alias("e"))
    islands = keyed_interval_islands(d, ["supplier_id"], "s", "e", utc_date("s"))
    return islands.select("supplier_id", F.col("island_start").alias("window_start"),
                          F.col("island_end").alias("window_end"),
                          F.col("members").alias("deliveries"))


MERGE_DELIVERY_WINDOWS_SQL = """
WITH iv AS (SELECT supplier_id, least(slot_from, slot_to) AS s, greatest(slot_from, slot_to) AS e
            FROM deliveries),
m AS (SELECT *, max(e) OVER (PARTITION BY supplier_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY supplier_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM m)
SELECT supplier_id, min(s) AS window_start, max(e) AS window_end, count(*) AS deliveries
FROM g GROUP BY supplier_id, island
"""


def delivery_pallet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pallet of each distinct delivery; none for NULL or non-positive counts."""
    d = _deliveries(spark, data_dir).distinct()
    n = F.col("pallets")
    return (d.where(n > 0)
            .select("delivery_id", F.explode(F.sequence(F.lit(0), n - 1)).alias("pallet_no")))


DELIVERY_PALLET_ROWS_SQL = """
SELECT delivery_id, CAST(unnest(range(pallets)) AS INTEGER) AS pallet_no
FROM (SELECT DISTINCT * FROM deliveries) WHERE pallets > 0
"""


def deliveries_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL count and share, and exact distinct count of every column."""
    from lakeshore.operators.quality import column_profile

    return column_profile(_deliveries(spark, data_dir))


DELIVERIES_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"(count(*) - count({c})) / count(*) AS null_share, count(DISTINCT {c}) AS distinct_values "
    f"FROM deliveries"
    for c in ["delivery_id", "delivery_date", "supplier_id", "product_id", "quantity", "price",
              "pallets", "slot_from", "slot_to"])


def supplier_hub(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Data-vault hub of suppliers from both tables that mention them.

    Sightings: supplier rows at registration and delivery rows at 00:00 UTC of the
    delivery date. With an ``existing`` hub, only new keys are returned.
    """
    s = _suppliers(spark, data_dir).select(
        "supplier_id", F.col("registered_at").alias("seen_at"),
        F.lit("delivery_suppliers").alias("source"), F.lit(0).alias("rank"))
    d = (_deliveries(spark, data_dir).groupBy("supplier_id")
         .agg(F.min("delivery_date").alias("d"))
         .select("supplier_id", day_start_utc("d").alias("seen_at"),
                 F.lit("deliveries").alias("source"), F.lit(1).alias("rank")))
    return vault_hub(s.unionByName(d), "supplier_id", "seen_at", "source", "supplier_hk",
                     source_rank=F.col("rank"), existing=existing)


SUPPLIER_HUB_SQL = """
WITH sightings AS (
  SELECT supplier_id, registered_at AS seen_at, 'delivery_suppliers' AS source, 0 AS rnk
  FROM delivery_suppliers
  UNION ALL
  SELECT supplier_id, CAST(delivery_date AS TIMESTAMP) AT TIME ZONE 'UTC', 'deliveries', 1
  FROM deliveries)
SELECT md5(CAST(supplier_id AS VARCHAR)) AS supplier_hk, supplier_id, seen_at AS first_seen,
       source AS record_source
FROM sightings QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY seen_at, rnk) = 1
"""


def supplier_product_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-vault link of supplier-product pairs seen in deliveries."""
    return vault_link(_deliveries(spark, data_dir), ["supplier_id", "product_id"],
                      "delivery_date", "link_hk", "deliveries")


SUPPLIER_PRODUCT_LINK_SQL = """
SELECT md5(CAST(supplier_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)) AS link_hk,
       supplier_id, product_id, min(delivery_date) AS first_date, count(*) AS deliveries
FROM deliveries GROUP BY supplier_id, product_id
"""


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision-safe MD5 fingerprint of each supplier's attributes (length-prefixed
    fields, ``-1:`` for NULL), for spotting changed rows."""
    from lakeshore.functions.columns import length_prefixed, timestamp_text_utc

    s = _suppliers(spark, data_dir)
    encoded = length_prefixed("name", "country", timestamp_text_utc("registered_at"))
    return s.select("supplier_id", F.md5(encoded).alias("fingerprint"))


ROW_FINGERPRINTS_SQL = """
SELECT supplier_id, md5(
  coalesce(CAST(length(name) AS VARCHAR) || ':' || name, '-1:') ||
  coalesce(CAST(length(country) AS VARCHAR) || ':' || country, '-1:') ||
  coalesce('26:' || strftime(registered_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '-1:'))
  AS fingerprint
FROM delivery_suppliers
"""


def join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five join types of deliveries and item prices on the product,
    from per-key counts only: no join result is produced."""
    from lakeshore.operators.relational import join_sizes

    return join_sizes(_deliveries(spark, data_dir), read_table(spark, data_dir, "item_prices"),
                      "product_id", "item_id")


JOIN_CARDINALITY_SQL = """
SELECT (SELECT count(*) FROM deliveries d JOIN item_prices p ON d.product_id = p.item_id) AS inner_rows,
       (SELECT count(*) FROM deliveries d LEFT JOIN item_prices p ON d.product_id = p.item_id) AS left_rows,
       (SELECT count(*) FROM deliveries d RIGHT JOIN item_prices p ON d.product_id = p.item_id) AS right_rows,
       (SELECT count(*) FROM deliveries d FULL JOIN item_prices p ON d.product_id = p.item_id) AS full_rows,
       (SELECT count(*) FROM deliveries) * (SELECT count(*) FROM item_prices) AS cross_rows
"""


def filter_placement_counts(spark: SparkSession, data_dir: str,
                            country: str = "Ardenia") -> DataFrame:
    """Distinct deliveries for left and right joins to suppliers, with the country filter
    in the join condition or after the join."""
    d = _deliveries(spark, data_dir)
    s = _suppliers(spark, data_dir)
    key = d["supplier_id"] == s["supplier_id"]
    in_country = s["country"] == F.lit(country)
    out = None
    for how in ("left", "right"):
        for place in ("on", "where"):
            joined = (d.join(s, key & in_country, how) if place == "on"
                      else d.join(s, key, how).where(in_country))
            row = joined.agg(F.count_distinct(d["delivery_id"]).alias("distinct_deliveries"))
            row = row.select(F.lit(how).alias("join_type"), F.lit(place).alias("filter_in"),
                             "distinct_deliveries")
            out = row if out is None else out.unionByName(row)
    return out


FILTER_PLACEMENT_COUNTS_SQL = """
SELECT 'left' AS join_type, 'on' AS filter_in, count(DISTINCT d.delivery_id) AS distinct_deliveries
FROM deliveries d LEFT JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id AND s.country = 'Ardenia'
UNION ALL
SELECT 'left', 'where', count(DISTINCT d.delivery_id)
FROM deliveries d LEFT JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id WHERE s.country = 'Ardenia'
UNION ALL
SELECT 'right', 'on', count(DISTINCT d.delivery_id)
FROM deliveries d RIGHT JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id AND s.country = 'Ardenia'
UNION ALL
SELECT 'right', 'where', count(DISTINCT d.delivery_id)
FROM deliveries d RIGHT JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id WHERE s.country = 'Ardenia'
"""


def supplier_name_key(name: str) -> str:
    """Comparable form of a supplier name: NFC-normalised, trimmed, lower-cased."""
    import unicodedata

    return unicodedata.normalize("NFC", name).strip().lower()


def ordered_slow_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-row Python function over suppliers in parallel batches; every output row
    keeps its input position (1..n by supplier id), fixed before the parallel step."""
    from lakeshore.operators.udfs import map_ordered

    s = _suppliers(spark, data_dir)
    return map_ordered(s, supplier_name_key, "name", "name_key", "string", ["supplier_id"],
                       bucket=F.floor(F.col("supplier_id") / 4096), keep=["supplier_id"])


ORDERED_SLOW_ENRICHMENT_SQL = """
SELECT row_number() OVER (ORDER BY supplier_id) AS position, supplier_id,
       lower(trim(nfc_normalize(name))) AS name_key
FROM delivery_suppliers
"""


def country_item_deliveries(spark: SparkSession, data_dir: str,
                            country: str = "Ardenia") -> DataFrame:
    """Per product delivered by suppliers of ``country``: distinct deliveries, units and
    the product's latest address.

    A chain of joins (deliveries, suppliers, latest item addresses) with the filter on
    the far dimension: Catalyst pushes the country filter into the supplier scan and
    prunes deliveries through the join before the address lookup.
    """
    from lakeshore.operators.dedup import last_per_key

    d = _deliveries(spark, data_dir).distinct()
    s = _suppliers(spark, data_dir).where(F.col("country") == country).select("supplier_id")
    latest = last_per_key(read_table(spark, data_dir, "item_addresses"), ["item_id"],
                          ["actual_date", "address"]).select(
        F.col("item_id").alias("product_id"), "address")
    per_product = (d.join(s, "supplier_id").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("deliveries"),
                        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0))
                        .alias("units")))
    return per_product.join(latest, "product_id", "left")


COUNTRY_ITEM_DELIVERIES_SQL = """
WITH a AS (SELECT item_id, address FROM item_addresses QUALIFY row_number() OVER (
             PARTITION BY item_id ORDER BY actual_date DESC, address DESC NULLS LAST) = 1),
p AS (SELECT d.product_id, count(*) AS deliveries, CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS units
      FROM (SELECT DISTINCT * FROM deliveries) d
      JOIN delivery_suppliers s ON d.supplier_id = s.supplier_id AND s.country = 'Ardenia'
      GROUP BY d.product_id)
SELECT p.product_id, p.deliveries, p.units, a.address FROM p LEFT JOIN a ON p.product_id = a.item_id
"""
