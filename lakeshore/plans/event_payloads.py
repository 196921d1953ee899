"""What the payloads of application events tell: shopping carts, the pages that users come back
to, and which keys the payloads carry at all.

Payloads are the widest column. Each job reads fields from them before anything is shuffled, or
blanks the payloads that it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import normalized_label, utc_date
from lakeshore.functions.json_fields import integer_field, is_object, read_json, string_field, value_kind
from lakeshore.operators.scan import keyed_runs
from lakeshore.plans.events import DISTINCT_EVENTS_SQL, distinct_events, hour_slice, payloads_only_of
from lakeshore.sources.tables import read_table


def carts(events: DataFrame) -> DataFrame:
    """Each user's shopping carts, from one row per event: ``user_id, cart_no, items, opened_at,
    purchased_at``.

    An ``add_to_cart`` whose payload names an item puts it in; the next ``purchase`` closes the
    cart. So carts are runs of one type among these two, which hold across time slices: a
    user with very many events is spread over them.
    """
    kind = F.col("event_type")
    item = F.when(kind == "add_to_cart", read_json("payload", lambda v: integer_field(v, "item", "bigint")))
    steps = (events.where(F.col("user_id").isNotNull() & kind.isin("add_to_cart", "purchase"))
             .select("user_id", "event_id", "event_time", (kind == "add_to_cart").alias("adds"), item.alias("items"))
             .where(~F.col("adds") | F.col("items").isNotNull()))
    runs = keyed_runs(steps, ["user_id"], [F.col("event_time"), F.col("event_id")], hour_slice(), "adds",
                      "event_time", listed="items")
    # Runs alternate, so a cart and the purchases that follow it get the same number here.
    cart_no = F.floor((F.col("run_no") + F.col("adds").cast("int")) / 2)
    first = F.col("first_event_time")
    return (runs.withColumn("cart_no", cart_no).where("cart_no > 0").groupBy("user_id", "cart_no")
            .agg(F.max_by("items", "adds").alias("items"), F.min(F.when(F.col("adds"), first)).alias("opened_at"),
                 F.min(F.when(~F.col("adds"), first)).alias("purchased_at")))


def shopping_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart with its items in the order added, and when it was opened and bought."""
    events = read_table(spark, data_dir, "app_events")
    return carts(distinct_events(payloads_only_of(events, "add_to_cart")))


SHOPPING_CARTS_SQL = DISTINCT_EVENTS_SQL + """
, steps AS (
  SELECT user_id, event_id, event_time, event_type = 'add_to_cart' AS adds,
         CASE WHEN event_type = 'add_to_cart' AND json_type(j) = 'OBJECT'
                   AND json_type(j, '$.item') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.item') AS BIGINT) END AS item
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM ev)
  WHERE user_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')),
kept AS (SELECT *, lag(adds) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS before
         FROM steps WHERE NOT adds OR item IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN adds AND coalesce(NOT before, true) THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS cart_no FROM kept)
SELECT user_id, CAST(cart_no AS BIGINT) AS cart_no,
       list(item ORDER BY event_time, event_id) FILTER (WHERE adds) AS items,
       min(event_time) FILTER (WHERE adds) AS opened_at,
       min(event_time) FILTER (WHERE NOT adds) AS purchased_at
FROM numbered WHERE cart_no > 0 GROUP BY user_id, cart_no
"""


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys the payloads of each event type carry, with which kinds of value, in how many
    events and since when. No key is known beforehand: each object is exploded into its keys."""
    objects = read_table(spark, data_dir, "app_events").select(
        "event_id", normalized_label("event_type").alias("event_type"), "event_time",
        read_json("payload", lambda v: F.when(is_object(v), v)).alias("v"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    return (fields.groupBy("event_type", "key", value_kind(F.col("value")).alias("kind"))
            .agg(F.count_distinct("event_id").alias("events"), F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time")))


PAYLOAD_KEY_INVENTORY_SQL = r"""
WITH p AS (SELECT event_id, event_time, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
                  CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM app_events),
f AS (SELECT p.*, e.key, e.type FROM p, json_each(j) e WHERE json_type(j) = 'OBJECT')
SELECT event_type, key,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
       count(DISTINCT event_id) AS events, min(event_time) AS first_time, max(event_time) AS last_time
FROM f GROUP BY ALL
"""


def user_weekly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and week (from Monday, UTC), the pages visited again, newly or no longer compared
    with the calendar week before."""
    day = utc_date("event_time")
    visits = (read_table(spark, data_dir, "app_events").where(F.col("user_id").isNotNull())
              .select("user_id", F.date_sub(day, F.weekday(day)).alias("week_start"),
                      read_json("payload", lambda v: string_field(v, "page")).alias("page")))
    # Sets leave out NULL, so events without a page need no filter, which would parse them twice.
    weeks = (visits.groupBy("user_id", "week_start").agg(F.collect_set("page").alias("pages"))
             .where(F.size("pages") > 0))
    before = weeks.select("user_id", F.date_add("week_start", 7).alias("week_start"), F.col("pages").alias("_before"))
    now, then = F.col("pages"), F.coalesce("_before", F.array().cast("array<string>"))
    added, dropped = F.array_except(now, then), F.array_except(then, now)
    return weeks.join(before, ["user_id", "week_start"], "left").select(
        "user_id", "week_start", F.sort_array(F.array_intersect(now, then)).alias("kept"),
        F.sort_array(added).alias("added"), F.sort_array(dropped).alias("dropped"),
        ((F.size(added) == 0) & (F.size(dropped) == 0)).alias("same_pages"))


USER_WEEKLY_PAGES_SQL = """
WITH p AS (SELECT user_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week_start,
                  CASE WHEN json_valid(payload) THEN payload END AS j FROM app_events WHERE user_id IS NOT NULL),
w AS (SELECT user_id, week_start, list(DISTINCT json_extract_string(j, '$.page')) AS pages
      FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.page') = 'VARCHAR' GROUP BY ALL),
b AS (SELECT w.*, coalesce(v.pages, CAST([] AS VARCHAR[])) AS old
      FROM w LEFT JOIN w v ON v.user_id = w.user_id AND v.week_start = w.week_start - 7)
SELECT user_id, week_start, list_sort(list_filter(pages, lambda x: list_contains(old, x))) AS kept,
       list_sort(list_filter(pages, lambda x: NOT list_contains(old, x))) AS added,
       list_sort(list_filter(old, lambda x: NOT list_contains(pages, x))) AS dropped,
       list_sort(pages) = list_sort(old) AS same_pages
FROM b
"""
