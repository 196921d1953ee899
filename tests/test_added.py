import pytest

from lakeshore.plans import accounts, deliveries, events, quotes, transfers
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (events.user_funnel_paths, events.USER_FUNNEL_PATHS_SQL),
    (events.user_type_mix, events.USER_TYPE_MIX_SQL),
    (transfers.transfer_channel_report, transfers.TRANSFER_CHANNEL_REPORT_SQL),
    (deliveries.country_item_deliveries, deliveries.COUNTRY_ITEM_DELIVERIES_SQL),
    (events.session_funnel_conversion, events.SESSION_FUNNEL_CONVERSION_SQL),
    (quotes.quote_gap_fill, quotes.QUOTE_GAP_FILL_SQL),
    (accounts.account_balance_history, accounts.ACCOUNT_BALANCE_HISTORY_SQL),
    (transfers.transfer_velocity_alerts, transfers.TRANSFER_VELOCITY_ALERTS_SQL),
    (quotes.dividend_yield_by_symbol, quotes.DIVIDEND_YIELD_BY_SYMBOL_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_batch_sessions_equal_stream_sessions_sql(spark, data_dir):
    from tests.oracle import duck_rows, spark_rows
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_dir}/app_events.parquet")
    got = events.user_sessions_batch(events.distinct_events(raw)).select(
        "user_id", "session_start", "session_end", "events", "purchases")
    sql = events.DISTINCT_EVENTS_SQL + """
, g AS (SELECT user_id, event_time, event_type,
               CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                         < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
        FROM ev WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time), max(event_time) + INTERVAL 30 MINUTE, count(*),
       count(*) FILTER (WHERE event_type = 'purchase') FROM s GROUP BY user_id, sid
"""
    assert spark_rows(got.withColumn("purchases", F.col("purchases").cast("long"))) == \
        duck_rows(data_dir, sql)
