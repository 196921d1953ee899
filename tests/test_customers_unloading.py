"""Cohorts, buyers, docks and missing keys: against their SQL on whole tables, and on small made-up
rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeshore.plans import customers, references, unloading
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (customers.signup_cohort_retention, customers.SIGNUP_COHORT_RETENTION_SQL),
    (customers.buyer_rfm_scores, customers.BUYER_RFM_SCORES_SQL),
    (unloading.docks_needed, unloading.DOCKS_NEEDED_SQL),
    (unloading.supplier_delivery_punctuality, unloading.SUPPLIER_DELIVERY_PUNCTUALITY_SQL),
    (references.orphan_references, references.ORPHAN_REFERENCES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_docks_count_what_is_open_at_one_moment(spark):
    windows = [("2024-03-01T08:00", "2024-03-01T10:00"), ("2024-03-01T10:00", "2024-03-01T11:00"),
               ("2024-03-01T09:00", "2024-03-01T09:30"), ("2024-03-01T23:00", "2024-03-03T00:00"),
               ("2024-03-04T08:00", "2024-03-04T08:00"), (None, None)]
    table = spark.createDataFrame([(a and at(a), b and at(b)) for a, b in windows],
                                  "opens timestamp, closes timestamp")
    rows = unloading.most_open_by_day(table).select(
        F.col("day").cast("string"), "deliveries", "docks", F.unix_seconds("peak_from").alias("s")).collect()
    assert sorted(map(tuple, rows)) == [
        ("2024-03-01", 4, 2, int(at("2024-03-01T09:00").timestamp())),
        ("2024-03-02", 1, 1, int(at("2024-03-02T00:00").timestamp()))]


def test_the_last_change_decides_the_window(spark):
    day = at("2024-03-01T08:00")
    slot = [day, day + dt.timedelta(hours=1)]
    deliveries = spark.createDataFrame([(1, *slot), (1, *slot), (2, *slot[::-1])],
                                       "delivery_id long, slot_from timestamp, slot_to timestamp")
    late = day + dt.timedelta(days=1)
    changes = spark.createDataFrame(
        [(5, 1, day, late, day), (4, 1, late, *slot), (6, 9, day, *slot)],
        "change_id long, delivery_id long, changed_at timestamp, slot_from timestamp, slot_to timestamp")
    rows = unloading.final_windows(deliveries, changes).select(
        "delivery_id", (F.unix_seconds("closes") - F.unix_seconds("opens")).alias("seconds")).collect()
    assert sorted(map(tuple, rows)) == [(1, 86_400), (2, 3_600)]


def test_weeks_without_activity_stay_in_a_cohort(spark):
    rows = [(1, " SignUp ", "2024-01-01T00:00"), (1, "view", "2024-01-21T23:59"), (2, "signup", "2024-01-07T12:00"),
            (2, "signup", "2024-01-09T12:00"), (3, "view", "2024-02-20T12:00"), (None, "signup", "2024-01-01T00:00")]
    events = spark.createDataFrame([(u, k, at(t)) for u, k, t in rows],
                                   "user_id long, event_type string, event_time timestamp")
    found = customers.cohort_retention(events).orderBy("weeks_since").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 2, 2, 1.0), (1, 2, 1, 0.5), (2, 2, 1, 0.5)]


def test_missing_keys_are_saved_once_and_null_is_none(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None)], "x long, y string")
    known = spark.createDataFrame([(1, "b"), (1, "b")], "x long, y string")
    assert [tuple(r) for r in references.missing_keys(table, ("x", "y"), [known]).collect()] == [(1, "a", 2)]
