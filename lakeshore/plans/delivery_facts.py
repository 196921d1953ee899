"""The monthly fact table of deliveries: a load that can be repeated, checks every row and
accounts for all of them.

Two tables lie side by side, both partitioned by month: ``facts`` has the accepted deliveries
with the supplier's country and the list price of the day, ``rejected`` the others as they came,
with every reason. A load replaces the months that it is given in both tables, so a delivery that
was corrected at the source moves from one to the other.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import day_start_utc, in_month, month_id
from lakeshore.operators.temporal import asof_join
from lakeshore.plans.items import price_versions
from lakeshore.session import reliable_checkpoint, work_path
from lakeshore.sources.layout import replace_partitions
from lakeshore.sources.tables import read_table

SOURCE = "deliveries"
FACT_COLS = ["delivery_id", "month_id", "supplier_id", "country", "product_id", "quantity", "amount",
             "list_amount"]


def with_reasons(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct deliveries with the supplier's ``country`` and ``reasons``: why each is rejected,
    an empty array if it is not."""
    columns = deliveries.columns
    known = suppliers.select("supplier_id", "country", F.lit(True).alias("_known")).distinct()
    rules = {f"{c} is missing": F.col(c).isNull() for c in columns}
    rules |= {f"{c} is negative": F.col(c) < 0 for c in ("quantity", "pallets")}
    rules["supplier is unknown"] = F.col("supplier_id").isNotNull() & F.col("_known").isNull()
    failed = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return deliveries.distinct().join(known, "supplier_id", "left").select(*columns, "country", failed.alias("reasons"))


def with_list_amount(deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Facts of accepted deliveries. ``list_amount`` takes the price in effect at 00:00 UTC of
    the delivery date."""
    probes = deliveries.withColumn("_at", day_start_utc("delivery_date")).withColumnRenamed("price", "unit_price")
    priced = asof_join(probes, price_versions(prices), "product_id", "_at", "item_id", "actual_date", ["price"])
    units = F.col("quantity").cast("long")
    return priced.withColumns({"amount": units * F.col("unit_price"), "list_amount": units * F.col("price")})


def load_delivery_facts(spark: SparkSession, data_dir: str, table_dir: str,
                        months: Sequence[int] | None = None) -> dict[str, int]:
    """Load ``months`` (such as 202011; default: all) into the tables below ``table_dir``.

    The rows are staged and counted first: unless accepted and rejected deliveries add up to the
    distinct ones read, nothing is published. Loading the same source again changes nothing.
    Returns the three counts.
    """
    source = read_table(spark, data_dir, SOURCE)
    if months is not None:
        source = source.where(functools.reduce(operator.or_, [in_month("delivery_date", m) for m in months], F.lit(False)))
    checked = reliable_checkpoint(with_reasons(source, read_table(spark, data_dir, "delivery_suppliers"))
                                  .withColumns({"month_id": month_id("delivery_date"), "record_source": F.lit(SOURCE)}))
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    facts = reliable_checkpoint(with_list_amount(accepted, read_table(spark, data_dir, "item_prices"))
                                .select(*FACT_COLS, "record_source"))
    rejected = checked.where(F.size("reasons") > 0).drop("country")
    counts = {"distinct": source.distinct().count(), "accepted": facts.count(), "rejected": rejected.count()}
    if counts["accepted"] + counts["rejected"] != counts["distinct"]:
        raise ValueError(f"deliveries do not add up, nothing was loaded: {counts}")
    replace_partitions(rejected, f"{table_dir}/rejected", "month_id", months)
    replace_partitions(facts, f"{table_dir}/facts", "month_id", months)
    return counts


def delivery_fact_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact table after a load of all months."""
    base = out_dir or work_path(spark, "delivery_facts")
    load_delivery_facts(spark, data_dir, base)
    return spark.read.parquet(f"{base}/facts").select(*FACT_COLS)


DELIVERY_FACT_LOAD_SQL = """
WITH versions AS (SELECT item_id, actual_date, max(price) AS list_price FROM item_prices GROUP BY 1, 2),
d AS (SELECT DISTINCT * FROM deliveries
      WHERE COLUMNS(*) IS NOT NULL AND quantity >= 0 AND pallets >= 0),
f AS (SELECT d.*, s.country, CAST(delivery_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS midnight
      FROM d JOIN (SELECT DISTINCT supplier_id, country FROM delivery_suppliers) s USING (supplier_id))
SELECT delivery_id, CAST(year(delivery_date) * 100 + month(delivery_date) AS INTEGER) AS month_id,
       supplier_id, country, product_id, quantity, CAST(quantity AS BIGINT) * price AS amount,
       CAST(quantity AS BIGINT) * list_price AS list_amount
FROM f ASOF LEFT JOIN versions v ON f.product_id = v.item_id AND f.midnight >= v.actual_date
"""
