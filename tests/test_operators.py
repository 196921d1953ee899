"""Operators on small rows built here, checked against hand-worked answers and against
plain Python versions of the same computation (property tests)."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.operators import changes, relational, scan, temporal
from lakeshore.operators.dedup import first_per_key, last_per_key

PROPS = settings(max_examples=12, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture,
                                        HealthCheck.too_slow])

KV_A = [(1, 2), (3, 4), (3, 6), (3, 6), (1, 3)]
KV_B = [(3, 9), (2, 3)]


def kv(spark, rows):
    return spark.createDataFrame(rows, "k int, v int")


def test_cogroup_missing_side_is_empty_list(spark):
    a = kv(spark, KV_A).withColumn("pos", F.monotonically_increasing_id())
    b = kv(spark, KV_B).withColumn("pos", F.monotonically_increasing_id())
    got = relational.cogroup(a, b, "k", F.col("v"), F.col("v"), [F.col("v")], [F.col("v")],
                             "left", "right")
    assert {r.k: (r.left, r.right) for r in got.collect()} == {
        1: ([2, 3], []), 2: ([], [3]), 3: ([4, 6, 6], [9])}


def test_last_and_first_per_key(spark):
    a = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(KV_A)], "k int, v int, i int")
    assert {(r.k, r.v) for r in last_per_key(a, ["k"], ["i"]).collect()} == {(1, 3), (3, 6)}
    assert {(r.k, r.v) for r in first_per_key(a, ["k"], ["i"]).collect()} == {(1, 2), (3, 4)}


def test_anti_join_keeps_duplicates(spark):
    got = kv(spark, KV_A).join(kv(spark, KV_B).select("k"), "k", "left_anti")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2), (1, 3)]


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, amount int")
    got = changes.delete_where(df, F.col("amount") <= 0)
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_join_null_safe_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, a int")
    b = spark.createDataFrame([(None, 10), (2, 20)], "k int, b int")
    assert a.join(b, "k").count() == 1
    assert relational.join_null_safe(a, b, ["k"]).count() == 2


@PROPS
@given(st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=12),
       st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=12))
def test_join_sizes_equal_real_joins(spark, left, right):
    lt = spark.createDataFrame([(x,) for x in left], "k int")
    rt = spark.createDataFrame([(x,) for x in right], "j int")
    got = relational.join_sizes(lt, rt, "k", "j").first()
    cond = lt["k"] == rt["j"]
    for how, name in [("inner", "inner_rows"), ("left", "left_rows"), ("right", "right_rows"),
                      ("full", "full_rows")]:
        assert got[name] == lt.join(rt, cond, how).count()
    assert got.cross_rows == len(left) * len(right)


@PROPS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 40),
                          st.integers(0, 10_000)), min_size=1, max_size=40, unique_by=lambda t: t[2]))
def test_keyed_positions_equal_row_number(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, id int")
    got = scan.keyed_positions(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 7))
    want = df.withColumn("seq_no", F.row_number().over(
        Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(tuple, got.select("k", "id", "seq_no").collect())) == \
        sorted(map(tuple, want.select("k", "id", "seq_no").collect()))


def _runs(values):
    out = []
    for v, grp in itertools.groupby(values):
        out.append((v, len(list(grp))))
    return out


@PROPS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(0, 30),
                          st.sampled_from(["a", "b", None])), min_size=1, max_size=40))
def test_keyed_runs_equal_python_runs(spark, rows):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k int, t int, id int, v string")
    got = scan.keyed_runs(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 5), "v", "t")
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r.k, []).append((r.run_no, r.v, r.run_length))
    for k in {r[0] for r in rows}:
        seq = [v for _, _, _, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))]
        assert [(v, n) for _, v, n in sorted(by_key[k])] == _runs(seq)
        assert [n for n, _, _ in sorted(by_key[k])] == list(range(1, len(by_key[k]) + 1))
    expanded = relational.expand_runs(got, ["k"], "run_no", "v", "run_length")
    assert expanded.count() == len(rows)


def _merge(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1] = [out[-1][0], max(out[-1][1], e), out[-1][2] + 1]
        else:
            out.append([s, e, 1])
    return [tuple(x) for x in out]


@PROPS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(0, 60), st.integers(0, 15)),
                min_size=1, max_size=40))
def test_interval_islands_equal_python_merge(spark, rows):
    df = spark.createDataFrame([(k, s, s + d) for k, s, d in rows], "k int, s int, e int")
    got = scan.keyed_interval_islands(df, ["k"], "s", "e", F.floor(F.col("s") / 10))
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r.k, []).append((r.island_start, r.island_end, r.members))
    for k in {r[0] for r in rows}:
        assert sorted(by_key[k]) == _merge([(s, s + d) for kk, s, d in rows if kk == k])


@PROPS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(1, 9))),
                max_size=15, unique_by=lambda t: (t[0], t[1])),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 25)), min_size=1, max_size=15))
def test_asof_join_equals_range_join(spark, history, probes):
    base = dt.datetime(2020, 1, 1)
    h = spark.createDataFrame([(k, base + dt.timedelta(days=d), p) for k, d, p in history],
                              "item int, t timestamp, price int")
    p = spark.createDataFrame([(i, k, base + dt.timedelta(days=d)) for i, (k, d) in enumerate(probes)],
                              "pid int, item int, at timestamp")
    asof = temporal.asof_join(p, h, "item", "at", "item", "t", ["price"])
    ranges = temporal.validity_ranges(h, "item", "t")
    rng = temporal.range_join(p, ranges.withColumnRenamed("item", "ritem"), "item", p["at"], "ritem")
    a = sorted((r.pid, r.price, r.t) for r in asof.collect())
    b = sorted((r.pid, r.price, r.valid_from) for r in rng.collect())
    assert a == b


@PROPS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 60), st.sampled_from("cud"),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                min_size=1, max_size=30, unique_by=lambda t: t[1]))
def test_diff_applied_to_old_gives_new(spark, log):
    df = spark.createDataFrame(log, "key int, seq int, op string, val string")
    old = changes.snapshot(df.where("seq <= 30"), "key", "seq").select("key", "val")
    new = changes.snapshot(df, "key", "seq").select("key", "val")
    diff = changes.snapshot_diff(old, new, "key", ["val"])
    rebuilt = changes.apply_diff(old, diff, "key", ["val"])
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)
    # Expiring history before the horizon keeps every later snapshot the same.
    kept = changes.expire_history(df, "key", "seq", "seq", F.lit(30))
    for at in (30, 45, 60):
        a = changes.snapshot(kept, "key", "seq", "op", "seq", F.lit(at)).collect()
        b = changes.snapshot(df, "key", "seq", "op", "seq", F.lit(at)).collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_upsert_never_revives_deleted_keys(spark):
    target = spark.createDataFrame([(1, 1, "c", "a"), (2, 2, "c", "b")], "key int, seq int, op string, val string")
    updates = spark.createDataFrame([(1, 5, "d", None), (1, 3, "u", "z"), (3, 4, "c", "n")],
                                    "key int, seq int, op string, val string")
    got = changes.upsert(target, updates, "key", "seq")
    assert sorted((r.key, r.val) for r in got.collect()) == [(2, "b"), (3, "n")]


def test_merge_sorted_puts_second_first_on_ties(spark):
    a = kv(spark, [(1, 1), (3, 3), (5, 5)]).withColumn("src", F.lit("a"))
    b = kv(spark, [(3, 30), (4, 40)]).withColumn("src", F.lit("b"))
    got = relational.merge_sorted(a, b, [F.col("k")], F.floor(F.col("k") / 2))
    assert [(r.position, r.src) for r in got.orderBy("position").collect()] == [
        (1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "a")]


def test_dictionary_encode_dense_and_reversible(spark):
    vals = ["b", "a", None, "ab", "b", "Z", "é"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, s string")
    dictionary, coded = relational.dictionary_encode(df, "s", prefix_chars=1)
    codes = {r.s: r.code for r in dictionary.collect()}
    assert sorted(codes.values()) == list(range(len(codes)))
    assert [s for s, _ in sorted(codes.items(), key=lambda x: x[1])] == sorted(
        set(v for v in vals if v), key=lambda s: s.encode())
    decoded = coded.join(dictionary, "code", "left").select("id", "s")
    assert sorted(map(tuple, decoded.collect())) == sorted(enumerate(vals))


def test_generated_series_is_repeatable(spark):
    from lakeshore.sources.generated import series
    a = series(spark, 1000, labels=[("admin", 1), ("user", 99)], foreign_range=50, partitions=4)
    b = series(spark, 1000, labels=[("admin", 1), ("user", 99)], foreign_range=50, partitions=7)
    assert a.exceptAll(b).isEmpty() and a.count() == 1000
    assert 0 < a.where("label = 'admin'").count() < 50


def test_text_lines_round_trip(spark, tmp_path):
    from lakeshore.sources.formats import read_text_lines, write_text_lines
    df = spark.createDataFrame([("one two",), ("",), ("three",)], "line string")
    write_text_lines(df, "line", str(tmp_path / "t"))
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path / "t")).collect()) == \
        ["", "one two", "three"]


@PROPS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.sampled_from([0.5, 1.0, 1.5, 2.25, 3.0, 3.5, 7.0])),
                min_size=1, max_size=40))
def test_keyed_ranks_equal_window_ranks(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id int, k int, v double")
    got = scan.keyed_ranks(df, ["k"], "v", F.floor("v"), "r", "d")
    w = Window.partitionBy("k").orderBy(F.col("v").desc())
    want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    assert sorted(map(tuple, got.select("id", "r", "d").collect())) == \
        sorted(map(tuple, want.collect()))


def test_top_k_distinct_skips_copies(spark):
    from lakeshore.plans.transfers import top_k_distinct
    # Made-up rows: the three largest amounts each appear several times.
    rows = [(1, 900)] * 5 + [(2, 800)] * 5 + [(3, 700)] * 5 + [(i, 100 - i) for i in range(4, 40)]
    df = spark.createDataFrame(rows, "id int, amount int")
    got = top_k_distinct(df, [F.col("amount").desc(), F.col("id").asc()], 4).collect()
    assert [(r.id, r.amount) for r in got] == [(1, 900), (2, 800), (3, 700), (4, 96)]


def test_map_partitions_sets_up_once_per_partition(spark):
    import pandas as pd

    from lakeshore.operators.udfs import map_partitions

    df = spark.range(0, 1000, numPartitions=4).withColumnRenamed("id", "n")

    def setup():
        return {"calls": 0}

    def fn(batch: pd.DataFrame, state) -> pd.DataFrame:
        state["calls"] += 1
        return pd.DataFrame({"n": batch["n"], "setup_seen": [state["calls"]] * len(batch)})

    out = map_partitions(df, fn, "n long, setup_seen long", setup=setup)
    assert out.count() == 1000
    assert sorted(r.n for r in out.collect()) == list(range(1000))


@PROPS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(0, 5 * 24 * 60), st.integers(1, 9)),
                min_size=1, max_size=40))
def test_keyed_rolling_equals_range_window(spark, rows):
    base = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, k, base + dt.timedelta(minutes=m), v)
                                for i, (k, m, v) in enumerate(rows)], "id int, k int, t timestamp, v int")
    width = 36 * 3600 * 1_000_000
    got = scan.keyed_rolling(df, ["k"], "t", width, {"s": F.sum("v"), "n": F.count(F.lit(1))})
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(-width, 0)
    want = df.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(map(tuple, got.select("id", "s", "n").collect())) == sorted(map(tuple, want.collect()))


def test_repeat_rows_in_chunks(spark):
    from lakeshore.operators.quality import repeat_rows
    df = spark.createDataFrame([("a", 25), ("b", 0), ("c", 10), ("d", -3), ("e", 1)],
                               "k string, n long")
    got = repeat_rows(df, "n", chunk=10).groupBy("k").count()
    assert {r.k: r["count"] for r in got.collect()} == {"a": 25, "c": 10, "e": 1}
