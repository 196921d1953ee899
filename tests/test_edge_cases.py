"""Cases in which rows or characters were easily lost."""

import os

from pyspark.sql import functions as F
from lakeshore.plans import accounts
from lakeshore.sources.formats import read_delimited, write_delimited


def _feed(spark, folder, rows):
    """Made-up account changes: (account, position, op, time, currency)."""
    schema = ("account_id long, lsn long, op string, changed_at string, owner_name string, "
              "currency string, balance decimal(18,2), tier string")
    full = [(a, n, op, at, "x" if op != "d" else None, cur, None, None) for a, n, op, at, cur in rows]
    (spark.createDataFrame(full, schema).withColumn("changed_at", F.to_timestamp("changed_at"))
     .write.parquet(os.path.join(folder, "account_changes.parquet")))


def test_currency_partitions_keep_null_and_intermediate_rows(spark, tmp_path):
    _feed(spark, str(tmp_path), [
        (1, 1, "c", "2020-05-01 00:00:00", "USD"), (1, 2, "u", "2021-02-01 00:00:00", "EUR"),
        (1, 3, "u", "2021-03-01 00:00:00", "GBP"), (2, 4, "c", "2020-05-01 00:00:00", None),
        (3, 5, "c", "2021-05-01 00:00:00", None), (4, 6, "c", "2020-05-01 00:00:00", "CHF"),
        (4, 7, "d", "2021-05-01 00:00:00", None)])
    out = accounts.accounts_upsert_by_currency(spark, str(tmp_path)).collect()
    found = {scope: sorted((r.account_id, r.currency or "") for r in out if r.key_scope == scope)
             for scope in ("global", "local")}
    assert found["global"] == [(1, "GBP"), (2, ""), (3, "")]
    assert found["local"] == [(1, "EUR"), (1, "GBP"), (1, "USD"), (2, ""), (3, "")]


def test_delimited_text_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([(" A",), ("B ",), ("C\tD",), ('"E"',)], "s string")
    write_delimited(df, str(tmp_path / "t"), "\t")
    assert sorted(read_delimited(spark, str(tmp_path / "t"), df.schema, "\t").collect()) == sorted(df.collect())
