"""Users as customers: how long new ones stay, and who the best buyers are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import normalized_label, utc_date
from lakeshore.operators.aggregates import even_cuts
from lakeshore.plans.events import DISTINCT_EVENTS_SQL, distinct_events, payloads_only_of, with_purchase
from lakeshore.session import reliable_checkpoint
from lakeshore.sources.tables import read_table


def cohort_retention(events: DataFrame) -> DataFrame:
    """Of the users whose first ``signup`` was in a week (from Monday, UTC), how many had any event
    in each week from then to the last one; weeks without any are there with 0.

    Redelivered events change nothing, so they are not removed. Events are first reduced to a row
    per user and week.
    """
    day = utc_date("event_time")
    weeks = (events.where("user_id is not null").groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
             .agg(F.max(normalized_label("event_type") == "signup").alias("signed_up")))
    users = (weeks.groupBy("user_id").agg(F.min(F.when(F.col("signed_up"), F.col("week"))).alias("cohort_week"),
                                          F.collect_set("week").alias("weeks"))
             .where("cohort_week is not null"))
    active = reliable_checkpoint(users.select("cohort_week", F.explode("weeks").alias("week"))
                                 .groupBy("cohort_week", "week").agg(F.count("*").alias("active_users")))
    last = active.agg(F.max("week").alias("last_week"))
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    every = sizes.join(F.broadcast(last)).withColumn("week", F.explode(F.sequence(
        "cohort_week", "last_week", F.expr("interval 7 days"))))
    active_users = F.coalesce("active_users", F.lit(0))
    return every.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_users",
        active_users.alias("active_users"), (active_users / F.col("cohort_users")).alias("retention"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each week's new users who were active in every week since."""
    return cohort_retention(read_table(spark, data_dir, "app_events").drop("payload"))


SIGNUP_COHORT_RETENTION_SQL = r"""
WITH e AS (SELECT user_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week,
                  lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'signup' AS signup
           FROM app_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, min(week) AS cohort_week FROM e WHERE signup GROUP BY user_id),
a AS (SELECT DISTINCT user_id, cohort_week, week FROM e JOIN u USING (user_id)),
w AS (SELECT cohort_week, count(*) AS cohort_users,
             unnest(generate_series(0, (SELECT max(week) FROM a) - cohort_week, 7)) AS days FROM u GROUP BY cohort_week)
SELECT w.cohort_week, CAST(days // 7 AS INTEGER) AS weeks_since, cohort_users, count(user_id) AS active_users,
       count(user_id) / cohort_users AS retention
FROM w LEFT JOIN a ON a.cohort_week = w.cohort_week AND a.week = w.cohort_week + CAST(days AS INTEGER)
GROUP BY w.cohort_week, days, cohort_users
"""


def _rating(value: str, cuts: str) -> Column:
    """1 for values up to the first cut, and one more for each cut that the value exceeds."""
    return 1 + F.size(F.filter(cuts, lambda cut: F.col(value) > cut))


def rated_buyers(purchases: DataFrame) -> DataFrame:
    """Per user of ``purchases`` (``user_id``, ``event_time``, ``amount``): the last one, their
    number and revenue, each rated from 1 to 5 by the share of buyers with a smaller value."""
    buyers = reliable_checkpoint(purchases.groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"), F.count("*").alias("purchases"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue")))
    rated = buyers
    for score, value, part in (("recency", "last_purchase", utc_date("last_purchase")),
                               ("frequency", "purchases", F.col("purchases")),
                               ("monetary", "revenue", F.floor(F.col("revenue")))):
        rated = (rated.join(F.broadcast(even_cuts(buyers, value, part, 5)))
                 .withColumn(score, _rating(value, "cuts")).drop("cuts"))
    return rated


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer with scores for how recently, how often and for how much they bought."""
    events = distinct_events(payloads_only_of(read_table(spark, data_dir, "app_events"), "purchase"))
    return rated_buyers(with_purchase(events).where("is_purchase and user_id is not null"))


BUYER_RFM_SCORES_SQL = DISTINCT_EVENTS_SQL + """
, b AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases,
               CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
        FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM b
"""
