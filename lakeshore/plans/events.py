"""The application event log: redelivery removal, per-user sequences, payload fields,
daily revenue, volume anomalies, hot keys, samples and approximate aggregates.

Events arrive at least once, so most reports first keep one copy per ``event_id`` (the
earliest received). One user holds a large share of all rows: per-user ordered work
(numbering, runs, lists) is computed in hour slices of event time with the running
figures of earlier slices carried forward, and per-user totals are salted two-step
aggregates, so that user never lands on a single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import normalized_label, utc_date
from lakeshore.functions.json_fields import (integer_field, is_object, number_field, read_json,
                                             string_field)
from lakeshore.operators.aggregates import frequent_values, salted_aggregate
from lakeshore.operators.dedup import first_delivery
from lakeshore.operators.quality import daily_volume_anomalies
from lakeshore.operators.scan import (chunked_lists, keyed_interval_islands, keyed_positions,
                                      keyed_runs)
from lakeshore.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000


def _order() -> list[Column]:
    """Per-user event order: event time, then event id."""
    return [F.col("event_time"), F.col("event_id")]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without their payload, the widest column, which the scan then skips."""
    return _raw(spark, data_dir).drop("payload")


def hour_slice(ts: str = "event_time") -> Column:
    """Hour of an instant as a number: the slice used for per-user ordered scans."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_HOUR))


def distinct_events(events: DataFrame) -> DataFrame:
    """One copy per event id (earliest received), with ``event_type`` normalised."""
    return first_delivery(events).withColumn("event_type", normalized_label("event_type"))


def payloads_only_of(events: DataFrame, kind: str) -> DataFrame:
    """``events`` with the payloads of other event types blanked, before copies are compared.

    Payloads are the widest column, and of copies that are equal in all else, event type
    included, the payload decides; so the choice stays the same.
    """
    return events.withColumn("payload", F.when(normalized_label("event_type") == kind, F.col("payload")))


def with_purchase(events: DataFrame) -> DataFrame:
    """Add ``amount`` (of purchases, from the payload) and ``is_purchase``: a 'purchase' event
    whose payload is a JSON object with a numeric amount."""
    amount = F.when(F.col("event_type") == "purchase",
                    read_json("payload", lambda v: number_field(v, "amount")))
    return (events.withColumn("amount", amount)
            .withColumn("is_purchase", (F.col("event_type") == "purchase")
                        & F.col("amount").isNotNull()))


# DuckDB: one copy per event id and normalised types, shared by the SQL statements below.
DISTINCT_EVENTS_SQL = r"""
WITH ev AS (
  SELECT event_id, user_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
         event_time, received_at, payload
  FROM app_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_time NULLS FIRST,
          event_type NULLS FIRST, user_id NULLS FIRST, payload NULLS FIRST) = 1
), purchases AS (
  SELECT * REPLACE (j AS payload),
         round(CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10)), 2) AS amount
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM ev)
  WHERE event_type = 'purchase' AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per normalised event type."""
    return (distinct_events(_headers(spark, data_dir)).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events")))


EVENT_TYPE_COUNTS_SQL = DISTINCT_EVENTS_SQL + """
SELECT event_type, count(*) AS events FROM ev GROUP BY event_type
"""


def user_event_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct events numbered 1..n in (event_time, event_id) order."""
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    numbered = keyed_positions(ev.select("user_id", "event_id", "event_time"), ["user_id"],
                               _order(), hour_slice())
    return numbered.select("user_id", "event_id", "event_time", "seq_no")


USER_EVENT_NUMBERING_SQL = DISTINCT_EVENTS_SQL + """
SELECT user_id, event_id, event_time,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS seq_no
FROM ev WHERE user_id IS NOT NULL
"""


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed top-level payload fields of every event row, with a JSON-validity flag."""
    fields = read_json("payload", lambda v: F.struct(
        F.coalesce(is_object(v), F.lit(False)).alias("valid"),
        number_field(v, "amount").alias("amount"), string_field(v, "currency").alias("currency"),
        integer_field(v, "code").alias("code"), string_field(v, "page").alias("page"),
        integer_field(v, "qty").alias("qty")))
    return _raw(spark, data_dir).select("event_id", "received_at", "payload", fields.alias("f")).select(
        "event_id", "received_at", F.when(F.col("payload").isNotNull(), F.col("f.valid")).alias("valid_json"),
        "f.amount", "f.currency", "f.code", "f.page", "f.qty")


PAYLOAD_FIELDS_SQL = """
WITH p0 AS (SELECT event_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS j,
                   payload IS NOT NULL AS present FROM app_events),
p AS (SELECT event_id, received_at, present, j AS payload,
             coalesce(json_type(j) = 'OBJECT', false) AS ok FROM p0)
SELECT event_id, received_at,
  CASE WHEN present THEN ok END AS valid_json,
  CASE WHEN ok AND json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38,10)), 2)
                 AS DECIMAL(18,2)) END AS amount,
  CASE WHEN ok AND json_type(payload, '$.currency') = 'VARCHAR'
       THEN json_extract_string(payload, '$.currency') END AS currency,
  CASE WHEN ok AND json_type(payload, '$.code') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.code') AS INTEGER) END AS code,
  CASE WHEN ok AND json_type(payload, '$.page') = 'VARCHAR'
       THEN json_extract_string(payload, '$.page') END AS page,
  CASE WHEN ok AND json_type(payload, '$.qty') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.qty') AS INTEGER) END AS qty
FROM p
"""


def daily_purchases(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Purchases and exact revenue per UTC day of event time (plus ``keys``)."""
    p = with_purchase(distinct_events(payloads_only_of(events, "purchase"))).where("is_purchase")
    return (p.groupBy(*(keys or []), utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("amount").cast("decimal(28,2)").alias("revenue")))


def previous_day_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's daily purchase revenue over the same user's revenue on the calendar day
    before (NULL when that day has none or zero); an older day never stands in."""
    daily = (daily_purchases(_raw(spark, data_dir).where(F.col("user_id").isNotNull()),
                             ["user_id"]).select("user_id", "event_date", "revenue"))
    prev = daily.select("user_id", F.date_add("event_date", 1).alias("event_date"),
                        F.col("revenue").alias("_prev"))
    ratio = F.when(F.col("_prev") != 0,
                   F.col("revenue").cast("double") / F.col("_prev").cast("double"))
    return (daily.join(prev, ["user_id", "event_date"], "left")
            .select("user_id", "event_date", "revenue", ratio.alias("ratio")))


PREVIOUS_DAY_REVENUE_RATIO_SQL = DISTINCT_EVENTS_SQL + """
, d AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
               CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
        FROM purchases WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT d.user_id, d.event_date, d.revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(d.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS ratio
FROM d LEFT JOIN d p ON p.user_id = d.user_id AND p.event_date = d.event_date - INTERVAL 1 DAY
"""


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose distinct-event count strays by more than half from the mean of the seven
    days before; days without events count as zero."""
    daily = (distinct_events(_headers(spark, data_dir))
             .groupBy(utc_date("event_time").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("events")))
    return daily_volume_anomalies(daily, "event_date", "events").select(
        "event_date", "events", "trailing_mean", "anomaly")


EVENT_VOLUME_ANOMALIES_SQL = DISTINCT_EVENTS_SQL + """
, d AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n
        FROM ev GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))
                      AS DATE) AS event_date FROM d),
f AS (SELECT s.event_date, coalesce(d.n, 0) AS events FROM spine s LEFT JOIN d USING (event_date)),
m AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(events) OVER w END AS trailing_mean
      FROM f WINDOW w AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT event_date, events, trailing_mean,
       coalesce(abs(events - trailing_mean) > 0.5 * trailing_mean, false) AS anomaly FROM m
"""


def event_hot_values(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most common raw values of ``user_id`` and ``event_type`` with shares."""
    return frequent_values(_raw(spark, data_dir), ["user_id", "event_type"], k)


EVENT_HOT_VALUES_SQL = """
WITH c AS (
  SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS rows
  FROM app_events GROUP BY 2
  UNION ALL
  SELECT 'event_type', event_type, count(*) FROM app_events GROUP BY 2)
SELECT column_name, CAST(pos AS INTEGER) AS pos, value, rows,
       rows / (SELECT count(*) FROM app_events) AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value NULLS FIRST) AS pos
  FROM c) WHERE pos <= 100
"""


def sampled(user_id: Column, share_of_2_32: int = 214748365) -> Column:
    """Repeatable hash sample: the first 8 hex digits of MD5(decimal id), as an unsigned
    number, below the threshold (214748365 is 5% of 2^32)."""
    head = F.substring(F.md5(user_id.cast("string")), 1, 8)
    return user_id.isNotNull() & (F.conv(head, 16, 10).cast("long") < share_of_2_32)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 5% sample of users by a hash of the id, with their row counts."""
    e = _raw(spark, data_dir)
    return (e.where(sampled(F.col("user_id"))).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows")))


SAMPLE_USERS_SQL = """
SELECT user_id, count(*) AS rows FROM app_events
WHERE user_id IS NOT NULL
  AND CAST('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT) < 214748365
GROUP BY user_id
"""


def hot_user_event_totals(spark: SparkSession, data_dir: str, salts: int = 32) -> DataFrame:
    """Distinct events, purchases and purchase amount per user, as a salted two-step
    aggregate: each user's events are first summed in ``salts`` groups by a hash of the
    event id, then the group totals are merged."""
    ev = with_purchase(distinct_events(payloads_only_of(_raw(spark, data_dir), "purchase"))).where(F.col("user_id").isNotNull())
    totals = salted_aggregate(
        ev, ["user_id"], F.col("event_id"),
        partial={"_e": F.count(F.lit(1)), "_p": F.count_if("is_purchase"),
                 "_a": F.sum(F.when(F.col("is_purchase"), F.col("amount")))},
        final={"events": F.sum("_e"), "purchases": F.sum("_p"),
               "amount": F.coalesce(F.sum("_a"), F.lit(0)).cast("decimal(28,2)")},
        salts=salts)
    return totals.select("user_id", F.col("events").cast("bigint"),
                         F.col("purchases").cast("bigint"), "amount")


HOT_USER_EVENT_TOTALS_SQL = DISTINCT_EVENTS_SQL + """
SELECT ev.user_id, count(*) AS events, count(p.event_id) AS purchases,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS amount
FROM ev LEFT JOIN purchases p ON ev.event_id = p.event_id
WHERE ev.user_id IS NOT NULL GROUP BY ev.user_id
"""


def user_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's event types as one list in (event_time, event_id) order.

    Lists are sorted in hour chunks per user and the chunks concatenated in order; only
    the final concatenation sees a user's whole list, which the result row must hold.
    """
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    lists = chunked_lists(ev, ["user_id"], _order(), hour_slice(), F.col("event_type"),
                          "event_types")
    return lists.select("user_id", "event_types", F.size("event_types").cast("bigint").alias("n"))


USER_EVENT_LISTS_SQL = DISTINCT_EVENTS_SQL + """
SELECT user_id, list(event_type ORDER BY event_time, event_id) AS event_types, count(*) AS n
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_basket_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array summaries of each user's time-ordered event types: size, distinct set, first
    purchase position, last type and whether all are page views. Built from per-user
    positions and mergeable aggregates, never from one materialised list."""
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    numbered = keyed_positions(ev.select("user_id", "event_id", "event_time", "event_type"),
                               ["user_id"], _order(), hour_slice())
    t = F.col("event_type")
    return numbered.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_set(t)).alias("type_set"),
        F.coalesce(F.min(F.when(t == "purchase", F.col("seq_no"))), F.lit(0)).cast("int")
        .alias("first_purchase_pos"),
        F.max_by(t, F.col("seq_no")).alias("last_type"),
        F.bool_and(t == "page_view").alias("all_views"))


USER_BASKET_ARRAYS_SQL = DISTINCT_EVENTS_SQL + """
, l AS (SELECT user_id, list(event_type ORDER BY event_time, event_id) AS types
        FROM ev WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, CAST(len(types) AS INTEGER) AS n, list_sort(list_distinct(types)) AS type_set,
       CAST(coalesce(list_position(types, 'purchase'), 0) AS INTEGER) AS first_purchase_pos,
       types[-1] AS last_type, list_bool_and(list_transform(types, lambda x: x = 'page_view')) AS all_views
FROM l
"""


def event_type_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's time-ordered events collapsed into runs of equal event type."""
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    runs = keyed_runs(ev.select("user_id", "event_id", "event_time", "event_type"),
                      ["user_id"], _order(), hour_slice(), "event_type", "event_time")
    return runs.select("user_id", "run_no", "event_type", "first_event_time", "run_length")


EVENT_TYPE_RUNS_SQL = DISTINCT_EVENTS_SQL + """
, o AS (SELECT user_id, event_type, event_time,
               lag(event_type) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev,
               row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS rn
        FROM ev WHERE user_id IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM event_type THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY rn) AS run_no FROM o)
SELECT user_id, CAST(run_no AS BIGINT) AS run_no, min(event_type) AS event_type,
       min(event_time) AS first_event_time, count(*) AS run_length
FROM r GROUP BY user_id, run_no
"""


def earliest_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` delivered rows in arrival order, numbered (a top-k, not a sort)."""
    order = [F.col("received_at"), F.col("event_id"), F.col("event_time")]
    e = _raw(spark, data_dir)
    top = e.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      *e.columns)


EARLIEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at, event_id, event_time) AS INTEGER) AS pos, *
FROM app_events ORDER BY received_at, event_id, event_time LIMIT 20
"""


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++, relative error ``rsd``):
    small fixed-size state per day, mergeable across partitions."""
    e = _raw(spark, data_dir)
    return (e.groupBy(utc_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_amount_percentiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase amounts per currency
    (rank error at most 1/``accuracy`` of the count), with the exact purchase count."""
    p = (with_purchase(distinct_events(payloads_only_of(_raw(spark, data_dir), "purchase"))).where("is_purchase")
         .withColumn("currency", read_json("payload", lambda v: string_field(v, "currency")))
         .where(F.col("currency").isNotNull()))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("currency").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
            .select("currency", "purchases", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def redistribute_by_key(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Events laid out three ways: hash-partitioned by user, range-partitioned by user, and
    merged into fewer partitions without a shuffle. One row per (mode, partition) with
    its rows, users and user range, which also shows where a hot user lands."""
    from lakeshore.sources.layout import redistribute

    e = _raw(spark, data_dir).select("event_id", "user_id")
    out = None
    for mode in ("hash", "range", "coalesce"):
        laid = redistribute(e, partitions if mode != "coalesce" else max(1, partitions // 4),
                            ["user_id"], mode)
        prof = (laid.groupBy(F.spark_partition_id().alias("partition_id"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                     F.min("user_id").alias("min_user"), F.max("user_id").alias("max_user"))
                .select(F.lit(mode).alias("mode"), "*"))
        out = prof if out is None else out.unionByName(prof)
    return out


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input partition of every event row and the row count of that partition."""
    e = _raw(spark, data_dir).select("event_id", "received_at",
                                     F.spark_partition_id().alias("partition_id"))
    counts = e.groupBy("partition_id").agg(F.count(F.lit(1)).alias("partition_rows"))
    return e.join(counts, "partition_id")


def user_events_secondary_sort(spark: SparkSession, data_dir: str,
                               partitions: int = 16) -> DataFrame:
    """Events laid out so each user's events share one partition, sorted by time within
    it (hash repartition by user, then a sort inside each partition)."""
    e = _raw(spark, data_dir)
    laid = (e.repartition(partitions, "user_id")
            .sortWithinPartitions("user_id", "event_time", "event_id"))
    return laid.withColumn("partition_id", F.spark_partition_id())


def user_funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's navigation path: the event types of consecutive runs in order, with
    array summaries (first steps, distinct steps, first cart and purchase positions,
    whether a purchase follows the first cart, the path without page views, last step).

    The path is built from run rows in run-number chunks, so a very active user's path
    is assembled from sorted pieces.
    """
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    runs = keyed_runs(ev.select("user_id", "event_id", "event_time", "event_type"),
                      ["user_id"], _order(), hour_slice(), "event_type", "event_time")
    paths = chunked_lists(runs, ["user_id"], [F.col("run_no")],
                          F.floor(F.col("run_no") / 4096), F.col("event_type"), "path")
    path = F.col("path")
    cart = F.array_position(path, "add_to_cart").cast("int")
    return paths.select(
        "user_id", "path", F.size(path).cast("int").alias("steps"),
        F.slice(path, 1, 3).alias("first_steps"),
        F.array_sort(F.array_distinct(path)).alias("visited"),
        cart.alias("cart_pos"),
        F.array_position(path, "purchase").cast("int").alias("purchase_pos"),
        ((cart > 0) & F.array_contains(F.slice(path, cart + 1, F.size(path)), "purchase"))
        .alias("converted"),
        F.array_remove(path, "page_view").alias("without_views"),
        F.element_at(path, -1).alias("last_step"))


USER_FUNNEL_PATHS_SQL = DISTINCT_EVENTS_SQL + """
, o AS (SELECT user_id, event_type, event_time, event_id,
               lag(event_type) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev
        FROM ev WHERE user_id IS NOT NULL),
p AS (SELECT user_id, list(event_type ORDER BY event_time, event_id) AS path FROM o
      WHERE prev IS NULL OR prev <> event_type GROUP BY user_id),
q AS (SELECT *, CAST(coalesce(list_position(path, 'add_to_cart'), 0) AS INTEGER) AS cart_pos FROM p)
SELECT user_id, path, CAST(len(path) AS INTEGER) AS steps, path[1:3] AS first_steps,
       list_sort(list_distinct(path)) AS visited, cart_pos,
       CAST(coalesce(list_position(path, 'purchase'), 0) AS INTEGER) AS purchase_pos,
       cart_pos > 0 AND list_contains(path[cart_pos + 1:], 'purchase') AS converted,
       list_filter(path, lambda x: x <> 'page_view') AS without_views, path[-1] AS last_step
FROM q
"""


def user_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from event type to distinct events, with lookups that default to
    zero (page views, purchases) and the most frequent type (ties: smallest name)."""
    ev = distinct_events(_headers(spark, data_dir)).where(F.col("user_id").isNotNull())
    counts = ev.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("type_counts"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("event_type"))).alias("_top"))
    m = F.col("type_counts")
    return mixed.select(
        "user_id", "type_counts",
        F.coalesce(F.try_element_at(m, F.lit("page_view")), F.lit(0)).cast("bigint")
        .alias("page_views"),
        F.coalesce(F.try_element_at(m, F.lit("purchase")), F.lit(0)).cast("bigint")
        .alias("purchases"),
        F.col("_top.event_type").alias("top_type"))


USER_TYPE_MIX_SQL = DISTINCT_EVENTS_SQL + """
, c AS (SELECT user_id, event_type, count(*) AS n FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, map_from_entries(list((event_type, n))) AS type_counts,
       coalesce(sum(n) FILTER (WHERE event_type = 'page_view'), 0) AS page_views,
       coalesce(sum(n) FILTER (WHERE event_type = 'purchase'), 0) AS purchases,
       arg_min(event_type, (-n, event_type)) AS top_type
FROM c GROUP BY user_id
"""


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def user_sessions_batch(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of each user's distinct events: a new session starts after ``gap_micros``
    or more without events.

    Each event covers the closed span ``[t, t + gap - 1 microsecond]``; overlapping spans
    merge into one session, so a gap of exactly ``gap`` starts a new one. The merge is
    the sliced island scan (day slices), so a very active user is spread over many tasks.
    Returns ``user_id, session_start, session_end (last event + gap), events, carts,
    purchases, first_cart, last_purchase``.
    """
    ev = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_type", F.col("event_time").alias("s"),
        F.timestamp_micros(F.unix_micros("event_time") + F.lit(gap_micros - 1)).alias("e"))
    t = F.col("event_type")
    islands = keyed_interval_islands(
        ev, ["user_id"], "s", "e", utc_date("s"),
        aggs={"carts": (F.count_if(t == "add_to_cart"), "sum"),
              "purchases": (F.count_if(t == "purchase"), "sum"),
              "first_cart": (F.min(F.when(t == "add_to_cart", F.col("s"))), "min"),
              "last_purchase": (F.max(F.when(t == "purchase", F.col("s"))), "max")})
    return islands.select(
        "user_id", F.col("island_start").alias("session_start"),
        F.timestamp_micros(F.unix_micros("island_end") + F.lit(1)).alias("session_end"),
        F.col("members").alias("events"), F.col("carts").cast("bigint"),
        F.col("purchases").cast("bigint"), "first_cart", "last_purchase")


def session_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, sessions with a cart, sessions with a
    purchase after their first cart, and the distinct users with such a converting
    session. Sessions come from the batch sessionisation of distinct events."""
    sessions = user_sessions_batch(distinct_events(_headers(spark, data_dir)))
    converted = F.col("last_purchase") > F.col("first_cart")
    return (sessions.groupBy(utc_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("carts") > 0).alias("cart_sessions"),
                 F.count_if(converted).alias("converting_sessions"),
                 F.count_distinct(F.when(converted, F.col("user_id"))).alias("converting_users")))


SESSION_FUNNEL_CONVERSION_SQL = DISTINCT_EVENTS_SQL + """
, g AS (SELECT user_id, event_type, event_time,
               CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                         < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
        FROM ev WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sess AS (SELECT user_id, min(event_time) AS start,
                count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
                min(event_time) FILTER (WHERE event_type = 'add_to_cart') AS first_cart,
                max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase
         FROM s GROUP BY user_id, sid)
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE carts > 0) AS cart_sessions,
       count(*) FILTER (WHERE last_purchase > first_cart) AS converting_sessions,
       count(DISTINCT user_id) FILTER (WHERE last_purchase > first_cart) AS converting_users
FROM sess GROUP BY 1
"""
