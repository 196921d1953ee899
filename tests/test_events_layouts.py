import pytest
from pyspark.sql import functions as F

from lakeshore.plans import events, layouts
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (events.event_type_counts, events.EVENT_TYPE_COUNTS_SQL),
    (events.user_event_numbering, events.USER_EVENT_NUMBERING_SQL),
    (events.payload_fields, events.PAYLOAD_FIELDS_SQL),
    (events.previous_day_revenue_ratio, events.PREVIOUS_DAY_REVENUE_RATIO_SQL),
    (events.event_volume_anomalies, events.EVENT_VOLUME_ANOMALIES_SQL),
    (events.event_hot_values, events.EVENT_HOT_VALUES_SQL),
    (events.sample_users, events.SAMPLE_USERS_SQL),
    (events.hot_user_event_totals, events.HOT_USER_EVENT_TOTALS_SQL),
    (events.user_event_lists, events.USER_EVENT_LISTS_SQL),
    (events.user_basket_arrays, events.USER_BASKET_ARRAYS_SQL),
    (events.event_type_runs, events.EVENT_TYPE_RUNS_SQL),
    (events.earliest_events, events.EARLIEST_EVENTS_SQL),
    (layouts.quotes_tsv_roundtrip, layouts.QUOTES_TSV_ROUNDTRIP_SQL),
    (layouts.events_json_roundtrip, layouts.EVENTS_JSON_ROUNDTRIP_SQL),
    (layouts.suppliers_xml_roundtrip, layouts.SUPPLIERS_XML_ROUNDTRIP_SQL),
    (layouts.columnar_roundtrip, layouts.COLUMNAR_ROUNDTRIP_SQL),
    (layouts.events_by_day_layout, layouts.EVENTS_BY_DAY_LAYOUT_SQL),
    (layouts.daily_quotes_overwrite, layouts.DAILY_QUOTES_OVERWRITE_SQL),
    (layouts.events_retention, layouts.EVENTS_RETENTION_SQL),
    (layouts.events_compaction, layouts.EVENTS_COMPACTION_SQL),
    (layouts.deliveries_bucketed_join, layouts.DELIVERIES_BUCKETED_JOIN_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_approx_distinct_within_bound(spark, data_dir):
    got = {r.event_date: r.approx_users
           for r in events.approx_distinct_users_per_day(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) "
        "FROM app_events GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n + 1e-9


def test_approx_percentiles_rank_bound(spark, data_dir):
    rows = events.approx_amount_percentiles(spark, data_dir).collect()
    con = duck(data_dir)
    amounts = {}
    for cur, amt in con.execute(events.DISTINCT_EVENTS_SQL + """
            SELECT json_extract_string(payload, '$.currency'), CAST(amount AS DOUBLE)
            FROM purchases WHERE json_type(payload, '$.currency') = 'VARCHAR'""").fetchall():
        amounts.setdefault(cur, []).append(amt)
    assert {r.currency for r in rows} == set(amounts)
    for r in rows:
        xs = sorted(amounts[r.currency])
        n = len(xs)
        assert r.purchases == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_by_day_layout_prunes(spark, data_dir):
    df = layouts.events_by_day_layout(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    part_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "event_date" in part_filters and ">=" in part_filters and "<=" in part_filters
    days = {r.event_date.isoformat() for r in df.select("event_date").distinct().collect()}
    assert days == {f"2024-04-0{d}" for d in range(1, 8)}


def test_bucketed_join_has_no_exchange(spark, data_dir):
    df = layouts.deliveries_bucketed_join(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_user_layouts(spark, data_dir):
    laid = events.user_events_secondary_sort(spark, data_dir)
    per_user = laid.groupBy("user_id").agg(F.count_distinct("partition_id").alias("p"))
    assert per_user.where("p > 1").count() == 0
    assert laid.count() == duck(data_dir).execute("SELECT count(*) FROM app_events").fetchone()[0]
    red = events.redistribute_by_key(spark, data_dir).collect()
    total = duck(data_dir).execute("SELECT count(*) FROM app_events").fetchone()[0]
    for mode in ("hash", "range", "coalesce"):
        assert sum(r.rows for r in red if r.mode == mode) == total
    rpp = events.rows_per_partition(spark, data_dir)
    assert rpp.count() == total


def test_compaction_files_are_few_bounded_and_sorted(spark, data_dir):
    import pandas as pd

    df = layouts.events_compaction(spark, data_dir, small_files=64, rows_per_file=5_000)
    files = df.inputFiles()
    total = df.count()
    assert len(files) < 64
    for path in files:
        part = pd.read_parquet(path.replace("file://", ""))
        assert len(part) <= 5_000
        keys = list(zip(part["user_id"].fillna(-2**62), part["event_time"], part["event_id"]))
        assert keys == sorted(keys)
    assert total == duck(data_dir).execute("SELECT count(*) FROM app_events").fetchone()[0]


def test_payload_fields_survive_json_round_trip(spark, data_dir):
    fields = events.payload_fields(spark, data_dir).drop("event_id", "received_at", "valid_json")
    schema = fields.schema
    back = fields.select(F.from_json(F.to_json(F.struct(*fields.columns)), schema).alias("r")) \
        .select("r.*")
    assert fields.exceptAll(back).isEmpty() and back.exceptAll(fields).isEmpty()


def test_time_range_read_is_half_open(spark, tmp_path):
    import datetime as dt

    from lakeshore.functions.columns import utc_instant
    from lakeshore.sources.layout import read_time_range, write_by_day

    utc = dt.timezone.utc
    # Made-up events on both sides of the range ends.
    times = [dt.datetime(2024, 4, 1, 0, 0, tzinfo=utc), dt.datetime(2024, 4, 7, 23, 59, tzinfo=utc),
             dt.datetime(2024, 4, 8, 0, 0, tzinfo=utc), dt.datetime(2024, 3, 31, 23, 59, tzinfo=utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, event_time timestamp")
    write_by_day(df, str(tmp_path / "t"), "event_time")
    got = read_time_range(spark, str(tmp_path / "t"), "event_time",
                          utc_instant("2024-04-01"), utc_instant("2024-04-08"))
    assert sorted(r.id for r in got.collect()) == [0, 1]
