import pytest

from lakeshore.plans import accounts, transfers
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (accounts.accounts_current, accounts.ACCOUNTS_CURRENT_SQL),
    (accounts.accounts_as_of, accounts.ACCOUNTS_AS_OF_SQL),
    (accounts.account_changes_since, accounts.ACCOUNT_CHANGES_SINCE_SQL),
    (accounts.accounts_diff, accounts.ACCOUNTS_DIFF_SQL),
    (accounts.expire_account_history, accounts.EXPIRE_ACCOUNT_HISTORY_SQL),
    (accounts.accounts_upsert, accounts.ACCOUNTS_UPSERT_SQL),
    (accounts.accounts_soft_delete, accounts.ACCOUNTS_SOFT_DELETE_SQL),
    (accounts.accounts_update_where, accounts.ACCOUNTS_UPDATE_WHERE_SQL),
    (accounts.account_history_lookup, accounts.ACCOUNT_HISTORY_LOOKUP_SQL),
    (accounts.account_changes_schema_merge, accounts.ACCOUNT_CHANGES_SCHEMA_MERGE_SQL),
    (accounts.anchor_model, accounts.ANCHOR_MODEL_SQL),
    (transfers.transfers_delete_invalid, transfers.TRANSFERS_DELETE_INVALID_SQL),
    (transfers.low_high_sums, transfers.LOW_HIGH_SUMS_SQL),
    (transfers.largest_transfers, transfers.LARGEST_TRANSFERS_SQL),
    (transfers.transfer_duplicates, transfers.TRANSFER_DUPLICATES_SQL),
    (transfers.transfer_amount_bands, transfers.TRANSFER_AMOUNT_BANDS_SQL),
    (transfers.null_comparison_filter, transfers.NULL_COMPARISON_FILTER_SQL),
    (transfers.transfers_bulk_load, transfers.TRANSFERS_BULK_LOAD_SQL),
    (transfers.apply_transfers, transfers.APPLY_TRANSFERS_SQL),
    (transfers.transfers_quality, transfers.TRANSFERS_QUALITY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_upsert_by_currency_scopes(spark, data_dir):
    from pyspark.sql import functions as F

    out = accounts.accounts_upsert_by_currency(spark, data_dir)
    glob = out.where(F.col("key_scope") == "global").drop("key_scope")
    local = out.where(F.col("key_scope") == "local").drop("key_scope")
    current = accounts.accounts_current(spark, data_dir)
    assert glob.exceptAll(current).isEmpty() and current.exceptAll(glob).isEmpty()
    # Local keys are unique per currency partition, and every current row is present.
    assert local.groupBy("currency", "account_id").count().where("count > 1").isEmpty()
    assert current.exceptAll(local).isEmpty()


def test_apply_transfers_conserves_the_total(spark, data_dir):
    from pyspark.sql import functions as F

    totals = transfers.apply_transfers(spark, data_dir).agg(
        F.sum("balance_before").alias("b"), F.sum("balance_after").alias("a")).first()
    assert totals.a == totals.b
