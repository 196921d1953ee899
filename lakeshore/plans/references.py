"""References between the tables: which keys are referred to but do not exist."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import table_name
from lakeshore.sources.storage import save_table
from lakeshore.sources.tables import read_table

#: The referring table and column, the other columns of its key, and the tables referred to, one of
#: which must have the key, with their columns.
REFERENCES: tuple[tuple[str, str, tuple[str, ...], dict[str, tuple[str, ...]]], ...] = (
    ("transfers", "src_account", (), {"account_changes": ("account_id",)}),
    ("transfers", "dst_account", (), {"account_changes": ("account_id",)}),
    ("deliveries", "supplier_id", (), {"delivery_suppliers": ("supplier_id",)}),
    ("deliveries", "product_id", (), {"item_prices": ("item_id",), "item_addresses": ("item_id",)}),
    ("slot_changes", "delivery_id", (), {"deliveries": ("delivery_id",)}),
    ("dividends", "symbol", ("exchange",), {"daily_quotes": ("symbol", "exchange")}),
)


def _has_null(columns: Sequence[str]) -> Column:
    return reduce(Column.__or__, (F.col(c).isNull() for c in columns))


def missing_keys(table: DataFrame, columns: Sequence[str], known: Sequence[DataFrame]) -> DataFrame:
    """Keys of ``table`` without NULL that none of ``known`` has, and their number of ``rows``.

    Both sides are reduced to distinct keys before they meet, so a frequent key is one row.
    """
    keys = table.where(~_has_null(columns)).groupBy(*columns).agg(F.count("*").alias("rows"))
    return keys.join(reduce(DataFrame.unionByName, known).distinct(), list(columns), "left_anti")


def orphan_references(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per reference, the rows of its table, those without a key, and those whose key does not exist.

    The missing keys are saved for repair to the catalog table ``table`` (a new name by default):
    ``reference``, ``key`` (its columns as text) and ``rows``.
    """
    missing, totals = [], []
    for child, column, others, parents in REFERENCES:
        rows, columns, name = read_table(spark, data_dir, child), (column, *others), F.lit(f"{child}.{column}")
        known = [read_table(spark, data_dir, parent).select(*[F.col(p).alias(c) for p, c in zip(
            keys, columns, strict=True)]) for parent, keys in parents.items()]
        missing.append(missing_keys(rows, columns, known).select(
            name.alias("reference"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"), "rows"))
        totals.append(rows.agg(F.count("*").alias("total_rows"), F.count_if(_has_null(columns)).alias("null_rows"))
                      .select(name.alias("reference"), "total_rows", "null_rows"))
    saved = save_table(reduce(DataFrame.unionAll, missing), table or table_name("missing_keys"))
    orphans = saved.groupBy("reference").agg(F.sum("rows").alias("orphan_rows"), F.count("*").alias("orphan_keys"))
    return (reduce(DataFrame.unionAll, totals).join(orphans, "reference", "left")
            .na.fill(0, ["orphan_rows", "orphan_keys"]))


ORPHAN_REFERENCES_SQL = """
WITH r AS (
  SELECT 'transfers.src_account' AS reference, CAST(src_account AS VARCHAR) AS key,
         src_account IN (SELECT account_id FROM account_changes WHERE account_id IS NOT NULL) AS known FROM transfers
  UNION ALL SELECT 'transfers.dst_account', CAST(dst_account AS VARCHAR),
         dst_account IN (SELECT account_id FROM account_changes WHERE account_id IS NOT NULL) FROM transfers
  UNION ALL SELECT 'deliveries.supplier_id', CAST(supplier_id AS VARCHAR),
         supplier_id IN (SELECT supplier_id FROM delivery_suppliers WHERE supplier_id IS NOT NULL) FROM deliveries
  UNION ALL SELECT 'deliveries.product_id', CAST(product_id AS VARCHAR),
         product_id IN (SELECT item_id FROM item_prices WHERE item_id IS NOT NULL
                        UNION ALL SELECT item_id FROM item_addresses WHERE item_id IS NOT NULL) FROM deliveries
  UNION ALL SELECT 'slot_changes.delivery_id', CAST(delivery_id AS VARCHAR),
         delivery_id IN (SELECT delivery_id FROM deliveries WHERE delivery_id IS NOT NULL) FROM slot_changes
  UNION ALL SELECT 'dividends.symbol', exchange || chr(31) || symbol,
         (exchange || chr(31) || symbol) IN (SELECT exchange || chr(31) || symbol FROM daily_quotes
           WHERE exchange || symbol IS NOT NULL) FROM dividends),
names AS (SELECT unnest(['transfers.src_account', 'transfers.dst_account', 'deliveries.supplier_id',
                         'deliveries.product_id', 'slot_changes.delivery_id', 'dividends.symbol']) AS reference)
SELECT n.reference, count(r.reference) AS total_rows,
       count(*) FILTER (WHERE r.reference IS NOT NULL AND key IS NULL) AS null_rows,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT known) AS orphan_rows,
       count(DISTINCT key) FILTER (WHERE NOT known) AS orphan_keys
FROM names n LEFT JOIN r USING (reference) GROUP BY n.reference
"""
