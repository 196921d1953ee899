"""Physical-plan properties the row comparisons cannot see: pushdown, pruning, top-k,
group limits, broadcasts and the splitting of hot keys."""

from pyspark.sql import functions as F

from lakeshore.functions.columns import in_month
from lakeshore.plans import accounts, deliveries, events, quotes, transfers, weather


import pytest


@pytest.fixture(autouse=True)
def long_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_key_lookup_is_pushed_into_the_scan(spark, data_dir):
    plan = optimized(accounts.account_history_lookup(spark, data_dir))
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,1)]" in plan


def test_period_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = optimized(deliveries.inactive_suppliers(spark, data_dir))
    assert "GreaterThanOrEqual(delivery_date,2021-03-01)" in plan
    assert "LessThan(delivery_date,2021-04-01)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = optimized(weather.city_max_temperature(spark, data_dir))
    assert "ReadSchema: struct<line:string>" in plan
    plan = optimized(weather.yearly_max_temperature(spark, data_dir))
    assert "ReadSchema: struct<obs_date:date,temp:int>" in plan
    plan = optimized(deliveries.max_odd_square(spark, data_dir))
    assert "ReadSchema: struct<quantity:int>" in plan


def test_top_k_does_not_sort_everything(spark, data_dir):
    plan = optimized(transfers.largest_transfers(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    plan = executed(quotes.top_symbols_per_exchange(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_hot_user_is_split_before_the_final_merge(spark, data_dir):
    df = events.hot_user_event_totals(spark, data_dir)
    assert "xxhash64(event_id" in logical(df)
    # The hot user's distinct events are spread over many salt groups.
    ev = events.distinct_events(spark.read.parquet(f"{data_dir}/app_events.parquet"))
    hot = (ev.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id)
    salts = (ev.where(F.col("user_id") == hot)
             .select(F.pmod(F.xxhash64("event_id"), F.lit(32)).alias("s")).distinct().count())
    assert salts > 16


def test_filtered_columnar_reads_push_filters(spark, data_dir, tmp_path):
    d = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    d.write.option("compression", "zstd").parquet(str(tmp_path / "p"))
    d.write.orc(str(tmp_path / "o"))
    for read in (spark.read.parquet(str(tmp_path / "p")), spark.read.orc(str(tmp_path / "o"))):
        plan = optimized(read.where(F.col("supplier_id") == 3))
        assert "PushedFilters: [IsNotNull(supplier_id), EqualTo(supplier_id,3)]" in plan


def test_ordered_scan_needs_one_shuffle_of_the_rows(spark, data_dir):
    plan = executed(events.user_event_numbering(spark, data_dir))
    # The dedup and slice shuffles ran once, into stored rows; both branches of the final
    # plan read those rows instead of scanning and deduplicating the table again.
    assert plan.count("FileScan parquet") == 0
    assert plan.count("Scan ExistingRDD") == 2


def test_account_checks_hash_the_smaller_side(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = spark.read.parquet(f"{data_dir}/transfers.parquet")
        ids = spark.read.parquet(f"{data_dir}/account_changes.parquet").select("account_id")
        plan = optimized(transfers.validate_transfers(t, ids))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan


@pytest.mark.parametrize("job", [
    events.event_type_counts, events.user_event_numbering, events.event_volume_anomalies,
    events.user_event_lists, events.user_basket_arrays, events.event_type_runs,
    events.user_funnel_paths, events.user_type_mix, events.session_funnel_conversion])
def test_events_are_read_without_unused_payloads(spark, data_dir, job):
    assert "payload" not in optimized(job(spark, data_dir))


def test_month_filter_is_pushed_into_the_scan(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/deliveries.parquet").where(
        in_month("delivery_date", 202012))
    plan = optimized(rows)
    assert "GreaterThanOrEqual(delivery_date,2020-12-01)" in plan
    assert "LessThan(delivery_date,2021-01-01)" in plan
