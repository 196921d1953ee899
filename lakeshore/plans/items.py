"""Item price and address histories: effective-dated versions, as-of and range joins,
latest attributes, set comparisons, co-grouping, a merged timeline, dictionary encoding
and text features.

A history row holds from its ``actual_date`` until the item's next row. Price versions
are resolved first: exact repeats count once, and of two prices at the same instant the
higher wins, a NULL price losing (but a NULL-only instant is a real "unknown" version).
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import MICROS_PER_DAY, day_start_utc, utc_date
from lakeshore.operators import temporal
from lakeshore.operators.dedup import last_per_key
from lakeshore.operators.scan import global_positions
from lakeshore.operators.udfs import map_partitions
from lakeshore.session import work_path
from lakeshore.sources.storage import store_parquet
from lakeshore.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_prices")


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_addresses")


def price_versions(prices: DataFrame) -> DataFrame:
    """One price per ``(item_id, actual_date)``: the highest, NULL only if all are NULL."""
    return prices.groupBy("item_id", "actual_date").agg(F.max("price").alias("price"))


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, "deliveries").distinct()
    return d.select("delivery_id", "product_id", "delivery_date",
                    day_start_utc("delivery_date").alias("probe_time"))


VERSIONS_SQL = """
WITH versions AS (SELECT item_id, actual_date, max(price) AS price FROM item_prices
                  GROUP BY item_id, actual_date)
"""


def first_seen_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address with the item and time of its first row and its row count."""
    a = _addresses(spark, data_dir).where(F.col("address").isNotNull())
    return (a.groupBy("address")
            .agg(F.min(F.struct("actual_date", "item_id")).alias("_first"),
                 F.count(F.lit(1)).alias("occurrences"))
            .select("address", F.col("_first.item_id").alias("first_item_id"),
                    F.col("_first.actual_date").alias("first_date"), "occurrences"))


FIRST_SEEN_ADDRESSES_SQL = """
SELECT address, item_id AS first_item_id, actual_date AS first_date,
       count(*) OVER (PARTITION BY address) AS occurrences
FROM item_addresses WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY actual_date, item_id) = 1
"""


def item_price_on_date(spark: SparkSession, data_dir: str, item_id: int = 1,
                       day: str = "2020-06-15") -> DataFrame:
    """The price of one item in effect on a day (changes during the day apply).

    Values are bound as SQL parameters, never spliced into the query text; the item
    filter reaches the Parquet scan.
    """
    versions = price_versions(_prices(spark, data_dir))
    return spark.sql(
        """
        SELECT item_id, price, actual_date AS since FROM {versions}
        WHERE item_id = :item_id
          AND actual_date < timestamp_micros(unix_date(date_add(:day, 1)) * :micros_per_day)
        ORDER BY actual_date DESC LIMIT 1
        """,
        args={"item_id": item_id, "day": dt.date.fromisoformat(day),
              "micros_per_day": MICROS_PER_DAY},
        versions=versions)


ITEM_PRICE_ON_DATE_SQL = VERSIONS_SQL + """
SELECT item_id, price, actual_date AS since FROM versions
WHERE item_id = 1 AND actual_date < TIMESTAMPTZ '2020-06-16 00:00:00+00'
ORDER BY actual_date DESC LIMIT 1
"""


def delivery_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct delivery, the list price in effect at 00:00 UTC of its date."""
    joined = temporal.asof_join(
        _deliveries(spark, data_dir), price_versions(_prices(spark, data_dir)),
        "product_id", "probe_time", "item_id", "actual_date", ["price"])
    return joined.select("delivery_id", "product_id", "delivery_date",
                         F.col("price").alias("list_price"),
                         F.col("actual_date").alias("price_since"))


DELIVERY_PRICE_ASOF_SQL = VERSIONS_SQL + """
, d AS (SELECT DISTINCT delivery_id, product_id, delivery_date,
               CAST(delivery_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS probe FROM deliveries)
SELECT d.delivery_id, d.product_id, d.delivery_date, v.price AS list_price,
       v.actual_date AS price_since
FROM d ASOF LEFT JOIN versions v ON d.product_id = v.item_id AND d.probe >= v.actual_date
"""


def item_price_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price version with its half-open validity range ``[valid_from, valid_to)``."""
    ranges = temporal.validity_ranges(price_versions(_prices(spark, data_dir)), "item_id",
                                      "actual_date")
    return ranges.select("item_id", "price", "valid_from", "valid_to")


ITEM_PRICE_VALIDITY_SQL = VERSIONS_SQL + """
SELECT item_id, price, actual_date AS valid_from,
       lead(actual_date) OVER (PARTITION BY item_id ORDER BY actual_date) AS valid_to
FROM versions
"""


def delivery_price_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct delivery, the price version whose range holds its date (range
    join: equi-join on the item plus the half-open range test)."""
    ranges = temporal.validity_ranges(price_versions(_prices(spark, data_dir)), "item_id",
                                      "actual_date")
    d = _deliveries(spark, data_dir)
    joined = temporal.range_join(d, ranges, "product_id", d["probe_time"], "item_id")
    return joined.select("delivery_id", "product_id", "delivery_date",
                         F.col("price").alias("list_price"),
                         F.col("valid_from").alias("price_since"))


DELIVERY_PRICE_BY_RANGE_SQL = DELIVERY_PRICE_ASOF_SQL


def latest_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest address and latest price of every item in either history (full outer join
    of the two latest-version tables; a latest NULL stays NULL)."""
    price = last_per_key(_prices(spark, data_dir), ["item_id"], ["actual_date", "price"])
    addr = last_per_key(_addresses(spark, data_dir), ["item_id"], ["actual_date", "address"])
    return (addr.select("item_id", "address", F.col("actual_date").alias("address_date"))
            .join(price.select("item_id", "price", F.col("actual_date").alias("price_date")),
                  "item_id", "full")
            .select("item_id", "address", "address_date", "price", "price_date"))


LATEST_ITEM_ATTRIBUTES_SQL = """
WITH p AS (SELECT item_id, price, actual_date AS price_date FROM item_prices
           QUALIFY row_number() OVER (PARTITION BY item_id
                                      ORDER BY actual_date DESC, price DESC NULLS LAST) = 1),
     a AS (SELECT item_id, address, actual_date AS address_date FROM item_addresses
           QUALIFY row_number() OVER (PARTITION BY item_id
                                      ORDER BY actual_date DESC, address DESC NULLS LAST) = 1)
SELECT coalesce(a.item_id, p.item_id) AS item_id, a.address, a.address_date, p.price,
       p.price_date
FROM a FULL JOIN p ON a.item_id = p.item_id
"""


def items_in_both_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with a price history and an address history (a semi join of distinct ids)."""
    p = _prices(spark, data_dir).select("item_id").distinct()
    return p.join(_addresses(spark, data_dir).select("item_id"), "item_id", "left_semi")


ITEMS_IN_BOTH_HISTORIES_SQL = """
SELECT item_id FROM item_prices INTERSECT SELECT item_id FROM item_addresses
"""


def items_price_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with prices but no address row, with their price row counts (anti join)."""
    counts = _prices(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("price_rows"))
    return counts.join(_addresses(spark, data_dir).select("item_id"), "item_id", "left_anti")


ITEMS_PRICE_ONLY_SQL = """
SELECT item_id, count(*) AS price_rows FROM item_prices
WHERE item_id NOT IN (SELECT item_id FROM item_addresses) GROUP BY item_id
"""


def all_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item in either history with its total row count (union all, then count)."""
    stacked = (_prices(spark, data_dir).select("item_id")
               .unionByName(_addresses(spark, data_dir).select("item_id")))
    return stacked.groupBy("item_id").agg(F.count(F.lit(1)).alias("history_rows"))


ALL_KNOWN_ITEMS_SQL = """
SELECT item_id, count(*) AS history_rows FROM
  (SELECT item_id FROM item_prices UNION ALL SELECT item_id FROM item_addresses) GROUP BY item_id
"""


def item_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, its prices and its addresses as two ordered lists; a side without values
    is an empty list. One tagged union and one grouping, no join."""
    from lakeshore.operators.relational import cogroup

    p = _prices(spark, data_dir).distinct()
    a = _addresses(spark, data_dir).distinct()
    return cogroup(p, a, "item_id", F.col("price"), F.col("address"),
                   [F.col("actual_date")], [F.col("actual_date")], "prices", "addresses")


def item_change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both histories as one sequence with global positions 1..n.

    Order: actual_date, address rows before price rows, item_id, then the value (NULL
    first). Positions are numbered per UTC day and offset by the row counts of earlier
    days, so no task has to sort the whole table.
    """
    p = _prices(spark, data_dir).select(
        F.lit("price").alias("source"), F.lit(1).alias("_src"), "item_id", "actual_date",
        "price", F.lit(None).cast("string").alias("address"))
    a = _addresses(spark, data_dir).select(
        F.lit("address").alias("source"), F.lit(0).alias("_src"), "item_id", "actual_date",
        F.lit(None).cast("int").alias("price"), "address")
    both = p.unionByName(a)
    order = [F.col("actual_date"), F.col("_src"), F.col("item_id"),
             F.col("price").asc_nulls_first(), F.col("address").asc_nulls_first()]
    numbered = global_positions(both, order, utc_date("actual_date"))
    return numbered.select("position", "source", "item_id", "actual_date", "price", "address")


ITEM_CHANGE_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY actual_date, src, item_id, price NULLS FIRST,
                                   address NULLS FIRST) AS position,
       source, item_id, actual_date, price, address FROM (
  SELECT 'price' AS source, 1 AS src, item_id, actual_date, price, NULL::VARCHAR AS address
  FROM item_prices
  UNION ALL
  SELECT 'address', 0, item_id, actual_date, NULL::INTEGER, address FROM item_addresses)
"""


def address_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       prefix_chars: int = 3) -> DataFrame:
    """Dictionary-encode addresses: dense codes 0..n-1 in binary value order.

    Distinct values are sliced by their first characters (a prefix keeps binary order),
    ranked within each slice, and offset by the sizes of earlier slices. The coded copy
    of the table is written alongside.
    """
    from lakeshore.operators.relational import dictionary_encode

    base = out_dir or work_path(spark, "address_dictionary")
    dictionary, coded = dictionary_encode(_addresses(spark, data_dir), "address", "code",
                                          prefix_chars)
    stored = store_parquet(dictionary, f"{base}/dictionary")
    coded.select("item_id", F.col("code").alias("address_code"), "actual_date") \
        .write.parquet(f"{base}/coded")
    return stored


ADDRESS_DICTIONARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY address) - 1 AS INTEGER) AS code,
       address, count AS uses
FROM (SELECT address, count(*) AS count FROM item_addresses WHERE address IS NOT NULL
      GROUP BY address)
"""


def address_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, upper-case form, word count, non-ASCII flag and house number per address."""
    a = _addresses(spark, data_dir).where(F.col("address").isNotNull())
    addr = F.col("address")
    digits = F.regexp_extract(F.ltrim(addr), r"^([0-9]+)", 1)
    return a.select(
        "item_id", "actual_date",
        F.char_length(addr).cast("int").alias("chars"),
        F.upper(addr).alias("upper_address"),
        F.size(F.filter(F.split(addr, " ", -1), lambda w: w != "")).cast("int").alias("words"),
        addr.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
        F.when(digits != "", digits.try_cast("int")).alias("house_number"))


ADDRESS_TEXT_FEATURES_SQL = """
SELECT item_id, actual_date, CAST(length(address) AS INTEGER) AS chars,
       upper(address) AS upper_address,
       CAST(len(list_filter(string_split(address, ' '), lambda x: x <> '')) AS INTEGER) AS words,
       regexp_matches(address, '[^\\x00-\\x7F]') AS non_ascii,
       TRY_CAST(nullif(regexp_extract(ltrim(address), '^([0-9]+)', 1), '') AS INTEGER) AS house_number
FROM item_addresses WHERE address IS NOT NULL
"""


def clean_address_text(value: str) -> str:
    """NFC-normalise, trim white space and collapse inner white-space runs to one space."""
    import unicodedata

    return " ".join(unicodedata.normalize("NFC", value).split())


def address_clean_function():
    """The typed, vectorised address cleaner, usable in DataFrames and (registered) SQL."""
    @F.pandas_udf("string")
    def address_clean(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else clean_address_text(v))

    return address_clean


def address_clean_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every address with a typed function that is also registered for SQL as
    ``address_clean``."""
    fn = address_clean_function()
    spark.udf.register("address_clean", fn)
    a = _addresses(spark, data_dir)
    return a.select("item_id", "actual_date", "address", fn("address").alias("address_clean"))


def item_price_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-vault satellite of item prices: a row only when an item's price changes (NULL
    equal to NULL), with a hash of the price (``md5('')`` for NULL)."""
    from lakeshore.operators.modelling import vault_satellite

    versions = price_versions(_prices(spark, data_dir))
    hash_diff = F.md5(F.coalesce(F.col("price").cast("string"), F.lit("")))
    return vault_satellite(versions, "item_id", "actual_date", hash_diff, ["price"])


ITEM_PRICE_SATELLITE_SQL = VERSIONS_SQL + """
SELECT item_id, load_date, price, hash_diff FROM (
  SELECT item_id, actual_date AS load_date, price,
         md5(coalesce(CAST(price AS VARCHAR), '')) AS hash_diff,
         lag(price) OVER (PARTITION BY item_id ORDER BY actual_date) AS prev,
         row_number() OVER (PARTITION BY item_id ORDER BY actual_date) AS rn
  FROM versions) WHERE rn = 1 OR prev IS DISTINCT FROM price
"""


def item_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and address of each item as one history: periods in which both stay the same.

    Of several rows at one instant the highest price, or the address largest in binary order,
    counts. An unknown (NULL) value holds like any other.
    """
    addresses = _addresses(spark, data_dir).groupBy("item_id", "actual_date").agg(F.max("address").alias("address"))
    return temporal.overlay_histories(
        {"price": price_versions(_prices(spark, data_dir)), "address": addresses}, "item_id", "actual_date",
        F.year(utc_date("actual_date")))


ITEM_STATE_HISTORY_SQL = VERSIONS_SQL + """
, a AS (SELECT item_id, actual_date, max(address) AS address FROM item_addresses GROUP BY ALL),
moments AS (SELECT item_id, actual_date FROM versions UNION SELECT item_id, actual_date FROM a),
states AS (SELECT m.item_id, m.actual_date, v.price, a.address
           FROM moments m ASOF LEFT JOIN versions v ON m.item_id = v.item_id AND m.actual_date >= v.actual_date
           ASOF LEFT JOIN a ON m.item_id = a.item_id AND m.actual_date >= a.actual_date),
starts AS (SELECT * FROM states WINDOW w AS (PARTITION BY item_id ORDER BY actual_date)
           QUALIFY row_number() OVER w = 1 OR lag(price) OVER w IS DISTINCT FROM price
                   OR lag(address) OVER w IS DISTINCT FROM address)
SELECT item_id, actual_date AS valid_from,
       lead(actual_date) OVER (PARTITION BY item_id ORDER BY actual_date) AS valid_to, price, address
FROM starts
"""


class AddressParser:
    """Cuts addresses of the form ``12 Some Street, Some City 123456`` into their parts; a comma
    and more text may follow. Making one compiles its pattern."""

    def __init__(self) -> None:
        self.form = re.compile(
            r"(?P<house_number>[0-9]+) +(?P<street>[^, ][^,]*), *(?P<city>[^, ][^,]*?) +(?P<zip>[0-9]{6}) *(?:,.*)?",
            re.DOTALL)

    def parse(self, address: str) -> dict[str, str | None]:
        """``house_number``, ``street``, ``city`` and ``zip``, all None for an address of another form."""
        found = self.form.fullmatch(address.strip(" "))
        return {name: found and found[name].strip(" ") for name in self.form.groupindex}


def split_addresses(addresses: DataFrame, parser=AddressParser) -> DataFrame:
    """``addresses`` (``address``, ``items``) with the parts of each. ``parser`` is set up once per
    partition, however many rows it has."""
    def parts(rows: pd.DataFrame, ready: AddressParser) -> pd.DataFrame:
        return pd.concat([rows, pd.DataFrame([ready.parse(a) for a in rows["address"]], index=rows.index)], axis=1)

    return map_partitions(addresses.select("address", "items"), parts,
                          "address string, items bigint, house_number string, street string, city string, zip string",
                          setup=parser)


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """House number, street, city and postal code of each distinct address, with the country of
    the code, whether it names a building and how many items have it."""
    distinct = (_addresses(spark, data_dir).where(F.col("address").isNotNull()).groupBy("address")
                .agg(F.count_distinct("item_id").alias("items")))
    countries = read_table(spark, data_dir, "zip_cities").groupBy("zip").agg(F.min("country").alias("country"))
    return split_addresses(distinct).join(F.broadcast(countries), "zip", "left").select(
        "address", "house_number", "street", "city", "zip", "country",
        F.contains(F.lower("address"), F.lit("building")).alias("in_building"), "items")


ADDRESS_PARTS_SQL = """
WITH a AS (SELECT address, count(DISTINCT item_id) AS items,
                  regexp_extract(trim(address, ' '),
                    '(?s)^([0-9]+) +([^, ][^,]*), *([^, ][^,]*?) +([0-9]{6}) *(,.*)?$',
                    ['house_number', 'street', 'city', 'zip']) AS p
           FROM item_addresses WHERE address IS NOT NULL GROUP BY address),
z AS (SELECT zip, min(country) AS country FROM zip_cities GROUP BY zip)
SELECT address, nullif(p.house_number, '') AS house_number, nullif(trim(p.street, ' '), '') AS street,
       nullif(trim(p.city, ' '), '') AS city, nullif(p.zip, '') AS zip, country,
       contains(lower(address), 'building') AS in_building, items
FROM a LEFT JOIN z ON a.p.zip = z.zip
"""
