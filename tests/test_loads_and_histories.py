"""Fact loads, statements, combined histories, carts and payload reports: against their SQL on
whole tables, and on small made-up rows with results worked out by hand."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakeshore.operators.relational import join_null_safe
from lakeshore.operators.scan import keyed_running_sums
from lakeshore.operators.temporal import next_join, overlay_histories
from lakeshore.plans import accounts, delivery_facts, event_payloads, items, quotes, texts, transfers
from lakeshore.sources.layout import replace_partitions
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("job, sql", [
    (delivery_facts.delivery_fact_load, delivery_facts.DELIVERY_FACT_LOAD_SQL),
    (transfers.account_statements, transfers.ACCOUNT_STATEMENTS_SQL),
    (items.item_state_history, items.ITEM_STATE_HISTORY_SQL),
    (items.address_parts, items.ADDRESS_PARTS_SQL),
    (event_payloads.shopping_carts, event_payloads.SHOPPING_CARTS_SQL),
    (event_payloads.payload_key_inventory, event_payloads.PAYLOAD_KEY_INVENTORY_SQL),
    (event_payloads.user_weekly_pages, event_payloads.USER_WEEKLY_PAGES_SQL),
    (quotes.symbol_total_return, quotes.SYMBOL_TOTAL_RETURN_SQL),
    (quotes.symbol_year_sheet, quotes.SYMBOL_YEAR_SHEET_SQL),
    (accounts.segment_balance_change, accounts.SEGMENT_BALANCE_CHANGE_SQL),
    (accounts.accounts_masked, accounts.ACCOUNTS_MASKED_SQL),
    (texts.corpus_text_roundtrip, texts.CORPUS_TEXT_ROUNDTRIP_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def write_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


# Delivery facts

SLOT = at("2020-05-01 08:00")
DELIVERY = ("delivery_id long, delivery_date date, supplier_id long, product_id long, quantity int, price int, "
            "pallets int, slot_from timestamp, slot_to timestamp")


def delivery(i, day, supplier=1, product=7, quantity=2, price=10, pallets=1, slot_to=SLOT):
    return i, dt.date.fromisoformat(day), supplier, product, quantity, price, pallets, SLOT, slot_to


def delivery_tables(spark, folder, deliveries):
    return write_tables(
        spark, folder, deliveries=(deliveries, DELIVERY),
        delivery_suppliers=([(1, "A", "PT", SLOT), (2, "B", None, SLOT)],
                            "supplier_id long, name string, country string, registered_at timestamp"),
        item_prices=([(7, 5, at("2020-05-01 00:00")), (7, 4, at("2020-05-01 00:00")), (7, None, at("2020-06-02 00:00")),
                      (7, 9, at("2020-05-01 00:01"))], "item_id long, price int, actual_date timestamp"))


def stored_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_rejected_deliveries_keep_every_reason(spark, tmp_path):
    rows = [delivery(1, "2020-05-01"), delivery(1, "2020-05-01"), delivery(2, "2020-05-02", supplier=2),
            delivery(3, "2020-06-03"), delivery(4, "2020-05-01", supplier=9, quantity=-1, slot_to=None),
            delivery(5, "2020-04-01", product=8), delivery(6, "2020-05-01", pallets=None)]
    data = delivery_tables(spark, tmp_path / "in", rows)
    counts = delivery_facts.load_delivery_facts(spark, data, str(tmp_path / "out"))
    assert counts == {"distinct": 6, "accepted": 4, "rejected": 2}
    facts = spark.read.parquet(f"{tmp_path}/out/facts")
    assert {r.delivery_id: (r.month_id, r.country, r.amount, r.list_amount) for r in facts.collect()} == {
        1: (202005, "PT", 20, 10), 2: (202005, None, 20, 18), 3: (202006, "PT", 20, None), 5: (202004, "PT", 20, None)}
    assert {r.record_source for r in facts.collect()} == {"deliveries"}
    rejected = {r.delivery_id: set(r.reasons) for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()}
    assert rejected == {4: {"slot_to is missing", "quantity is negative", "supplier is unknown"},
                        6: {"pallets is missing"}}


def test_loading_a_month_again_replaces_only_that_month(spark, tmp_path):
    out = str(tmp_path / "out")
    before = [delivery(1, "2020-05-01"), delivery(2, "2020-06-01"), delivery(3, "2020-07-01", quantity=-1)]
    data = delivery_tables(spark, tmp_path / "in", before)
    delivery_facts.load_delivery_facts(spark, data, out)

    def tables():
        spark.catalog.clearCache()
        return [spark_rows(spark.read.parquet(f"{out}/{t}")) for t in ("facts", "rejected")]

    first, june = tables(), stored_files(f"{out}/facts/month_id=202006")
    delivery_facts.load_delivery_facts(spark, data, out, [202005])
    delivery_facts.load_delivery_facts(spark, data, out)
    assert tables() == first

    june = stored_files(f"{out}/facts/month_id=202006")
    # May's delivery is now wrong, July's is mended, and June's changed but is not loaded.
    delivery_tables(spark, tmp_path / "in", [delivery(1, "2020-05-01", quantity=-1), delivery(2, "2020-06-01", quantity=50),
                                             delivery(3, "2020-07-01", quantity=1)])
    delivery_facts.load_delivery_facts(spark, data, out, [202005, 202007])
    facts, rejected = (spark.read.parquet(f"{out}/{t}").collect() for t in ("facts", "rejected"))
    assert {(r.delivery_id, r.quantity) for r in facts} == {(2, 2), (3, 1)}
    assert {r.delivery_id for r in rejected} == {1}
    assert stored_files(f"{out}/facts/month_id=202006") == june


def test_replaced_partitions_may_have_any_name(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "v int, name string"
    rows = [(1, "a/b=c%"), (2, None), (3, "é {x}"), (4, "plain")]
    replace_partitions(spark.createDataFrame(rows, schema), path, "name")
    replace_partitions(spark.createDataFrame([(5, "plain")], schema), path, "name", ["plain", "a/b=c%", None])
    assert {(r.v, r.name) for r in spark.read.parquet(path).collect()} == {(5, "plain"), (3, "é {x}")}


# Statements


def test_running_sums_equal_a_plain_scan(spark):
    rng = random.Random(8)
    rows = [(k, t, rng.randint(-50, 50)) for k in "ab" for t in rng.sample(range(400), 150)]
    got = keyed_running_sums(spark.createDataFrame(rows, "k string, t int, x int"), ["k"], [F.col("t")],
                             F.floor(F.col("t") / 20), "x", {"n": F.count(F.lit(1))}).collect()
    for r in got:
        sums, total, before = [], 0, 0
        for _, t, x in sorted(row for row in rows if row[0] == r.k):
            total += x
            if t // 20 < r.slice:
                before = total
            elif t // 20 == r.slice:
                sums.append(total)
        assert (r.before, r.before + r.total, r.lowest, r.n) == (before, sums[-1], min(sums), len(sums))


def test_statement_follows_the_order_of_transfers(spark, tmp_path):
    change = "account_id long, lsn long, op string, changed_at timestamp, owner_name string, currency string, " \
             "balance decimal(18,2), tier string"
    then = at("2021-01-01 00:00")
    log = [(a, a, op, then, "x", "EUR", b, None) for a, op, b in [(1, "c", Decimal(100)), (2, "c", None), (3, "d", None)]]
    january, february = at("2022-01-31 23:59"), at("2022-02-01 00:00")
    sent = [(11, 1, 2, Decimal("80.00"), january, "app"), (10, 2, 1, Decimal("30.00"), january, "app"),
            (11, 1, 2, Decimal("80.00"), january, "app"), (12, 1, 2, Decimal("60.00"), february, "app"),
            (13, 1, 3, Decimal("5.00"), february, "app"), (14, 1, 1, Decimal("5.00"), february, "app")]
    data = write_tables(spark, tmp_path, account_changes=(log, change), transfers=(
        sent, "transfer_id long, src_account long, dst_account long, amount decimal(18,2), requested_at timestamp, channel string"))
    rows = {(r.account_id, r.month_id): tuple(map(float, r[2:])) for r in transfers.account_statements(spark, data).collect()}
    # opening, received, sent, closing, transfers, lowest
    assert rows == {(1, 202201): (100, 30, 80, 50, 2, 50), (1, 202202): (50, 0, 60, -10, 1, -10),
                    (2, 202201): (0, 80, 30, 50, 2, -30), (2, 202202): (50, 60, 0, 110, 1, 110)}


# Histories


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_overlaid_histories_equal_a_lookup_at_every_moment(spark, width):
    rng = random.Random(width)
    sides = {name: {(k, t): rng.choice([None, 1, 2]) for k in (1, 2, None) for t in rng.sample(range(60), 25)} for name in "pq"}
    frames = {n: spark.createDataFrame([(k, t, v) for (k, t), v in side.items()], f"k int, t int, {n} int")
              for n, side in sides.items()}
    rows = overlay_histories({n: f.where("k is not null") for n, f in frames.items()}, "k", "t", F.floor(F.col("t") / width)).collect()
    for k in (1, 2):
        periods = sorted((r.valid_from, r.valid_to, r.p, r.q) for r in rows if r.k == k)
        assert periods[0][0] == min(t for side in sides.values() for (key, t) in side if key == k)
        assert [p[1] for p in periods] == [p[0] for p in periods[1:]] + [None]
        assert all(a[2:] != b[2:] for a, b in zip(periods, periods[1:]))
        for moment in range(periods[0][0], 60):
            holding = [p for p in periods if p[0] <= moment and (p[1] is None or moment < p[1])]
            want = []
            for side in sides.values():
                known = [(t, v) for (key, t), v in side.items() if key == k and t <= moment]
                want.append(max(known, key=lambda x: x[0])[1] if known else None)
            assert [list(h[2:]) for h in holding] == [want]


def test_next_row_at_or_after_a_time(spark):
    days = spark.createDataFrame([("a", at("2020-01-02"), 2), ("a", at("2020-03-05"), 5)], "k string, d timestamp, v int")
    probes = spark.createDataFrame([("a", at("2020-01-01")), ("a", at("2020-01-02")), ("a", at("2020-01-03")),
                                    ("a", at("2020-03-06")), ("b", at("2020-01-01"))], "k string, t timestamp")
    rows = next_join(probes, days, "k", "t", "k", "d", ["v"]).select("k", F.date_format("t", "MMdd").alias("t"), "v").collect()
    assert {(r.k, r.t): r.v for r in rows} == {
        ("a", "0101"): 2, ("a", "0102"): 2, ("a", "0103"): 5, ("a", "0306"): None, ("b", "0101"): None}


def test_dividends_are_reinvested_on_the_next_quote_day(spark, tmp_path):
    day = dt.date.fromisoformat
    quote = "exchange string, symbol string, trade_date date, price_open double, price_high double, price_low double, " \
            "price_close double, volume long, adj_close double"
    closes = [("A", "2010-01-04", 10.0), ("A", "2010-01-06", 20.0), ("A", "2010-01-06", 15.0), ("A", "2010-01-08", 40.0),
              ("B", "2010-01-04", 3.0), ("B", "2010-01-05", float("nan")), ("C", "2010-01-05", 0.0)]
    paid = [("A", "2010-01-05", 2.0), ("A", "2010-01-06", 3.0), ("A", "2010-01-04", 9.0), ("A", "2010-01-09", 9.0), ("B", "2010-01-05", 1.0)]
    data = write_tables(
        spark, tmp_path, daily_quotes=([("X", s, day(d), 1.0, 1.0, 1.0, c, 1, 1.0) for s, d, c in closes], quote),
        dividends=([("X", s, day(d), x, SLOT) for s, d, x in paid],
                   "exchange string, symbol string, ex_date date, dividend double, announced_at timestamp"))
    rows = {r.symbol: (r.price_growth, r.total_growth) for r in quotes.symbol_total_return(spark, data).collect()}
    assert rows == {"A": (4.0, 4.0 * 1.25), "B": (1.0, 1.0)}


def test_null_keys_match_in_a_full_join(spark):
    a = spark.createDataFrame([(None, "x", 1), ("p", None, 2), ("q", "q", 3)], "k string, l string, a int")
    b = spark.createDataFrame([(None, "x", 10), ("p", None, 20), (None, None, 30)], "k string, l string, b int")
    rows = {tuple(r) for r in join_null_safe(a, b, ["k", "l"], "full").collect()}
    assert rows == {(None, "x", 1, 10), ("p", None, 2, 20), ("q", "q", 3, None), (None, None, None, 30)}


# Events


def test_carts_are_cut_by_purchases(spark):
    def add(i, item):
        return "add_to_cart", i, f'{{"item":{item}}}'

    steps = [("purchase", 0, None), add(1, 5), ("page_view", 2, None), add(3, 5), add(3, 4), add(4, "1.5"), add(4, '"6"'),
             ("purchase", 70, "{"), ("purchase", 71, None), add(200, 2**40), add(5000, 8)]
    rows = [(n, 1, kind, at("2024-03-01") + dt.timedelta(minutes=m), p) for n, (kind, m, p) in enumerate(steps)]
    rows += [(50, 2, *add(0, 1)[:1], at("2024-03-01"), '{"item":1}] x'), (51, None, "add_to_cart", at("2024-03-01"), '{"item":1}')]
    found = event_payloads.carts(spark.createDataFrame(
        rows, "event_id long, user_id long, event_type string, event_time timestamp, payload string"))
    minutes = [F.round((F.unix_seconds(c) - int(at("2024-03-01").timestamp())) / 60).cast("int") for c in ("opened_at", "purchased_at")]
    assert {tuple(r) for r in found.select("user_id", "cart_no", F.array_join("items", ","), *minutes).collect()} == {
        (1, 1, "5,5,4", 1, 70), (1, 2, f"{2**40},8", 200, None)}


def test_a_new_payload_key_gives_a_new_row(spark, tmp_path):
    payloads = ['{"a":1,"a":"x"}', '{"a":null,"B ":[1],"b":{},"c":true,"d":"1"}', "{}", "[1]", None, '{"a":1} x']
    rows = [(1, " Click", at("2024-03-01"), p) for p in payloads]
    data = write_tables(spark, tmp_path, app_events=(rows, "event_id long, event_type string, event_time timestamp, payload string"))
    found = event_payloads.payload_key_inventory(spark, data).collect()
    assert {(r.event_type, r.key, r.kind, r.events) for r in found} == {
        ("click", "a", "string", 1), ("click", "a", "null", 1), ("click", "B ", "array", 1), ("click", "b", "object", 1),
        ("click", "c", "boolean", 1), ("click", "d", "string", 1)}


def test_pages_are_compared_with_the_calendar_week_before(spark, tmp_path):
    visits = [("2024-03-04", "/b"), ("2024-03-10", "/a"), ("2024-03-11", "/a"), ("2024-03-12", "/Z"), ("2024-03-25", "/a"), ("2024-04-01", "/a")]
    rows = [(1, at(d), f'{{"page":"{p}"}}') for d, p in visits] + [(1, at("2024-03-18"), "{}")]
    data = write_tables(spark, tmp_path, app_events=(rows, "user_id long, event_time timestamp, payload string"))
    found = event_payloads.user_weekly_pages(spark, data).collect()
    assert {str(r.week_start): tuple(r[2:]) for r in found} == {
        "2024-03-04": ([], ["/a", "/b"], [], False), "2024-03-11": (["/a"], ["/Z"], ["/b"], False),
        "2024-03-25": ([], ["/a"], [], False), "2024-04-01": (["/a"], [], [], True)}


# Texts and names


def test_only_newlines_end_a_line(spark, tmp_path):
    rows = [(1, "a\rb\n\n"), (2, ""), (3, None), (4, " c\r\nd"), (5, "d")]
    data = write_tables(spark, tmp_path, documents=(rows, "doc_id long, text string"))
    found = texts.corpus_text_roundtrip(spark, data).collect()
    assert {r.line: r.n for r in found} == {"a\rb": 1, "": 3, " c\r": 1, "d": 2}


def test_address_forms():
    parse = items.AddressParser().parse
    assert parse("  12 High Street ,  New Town  012345 , Building 2, left") == {
        "house_number": "12", "street": "High Street", "city": "New Town", "zip": "012345"}
    for other in ["", "High Street, Town 012345", "12 High Street Town 012345", "12 High Street, 012345",
                  "12 High Street, Town 12345", "12 High Street, Town 0123456", "12 , Town 012345", "12a High, Town 012345"]:
        assert set(parse(other).values()) == {None}, other


def test_address_parser_is_set_up_once_per_partition(spark):
    made = spark.sparkContext.accumulator(0)

    def parser():
        made.add(1)
        return items.AddressParser()

    rows = spark.range(5_000).selectExpr("concat(id, ' Road, Town 123456') as address", "id as items").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        assert items.split_addresses(rows, parser).where("zip = '123456'").count() == 5_000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert made.value == 3


def test_masked_names(spark, tmp_path):
    names = [" Ana  Lopez", "ANA", "  ", "", None, "Éa 𝒳yz", "12"]
    rows = [(i, 1, "c", SLOT, n, "EUR", None, None) for i, n in enumerate(names)]
    data = write_tables(spark, tmp_path, account_changes=(
        rows, "account_id long, lsn long, op string, changed_at timestamp, owner_name string, currency string, balance decimal(18,2), tier string"))
    found = accounts.accounts_masked(spark, data).orderBy("account_id").collect()
    assert [(r.owner_masked, r.all_caps) for r in found] == [
        ("A** L****", False), ("A**", True), ("", False), ("", False), (None, None), ("É* 𝒳**", False), ("1*", False)]


# Storage


def test_reading_some_days_skips_the_other_files(spark, data_dir, tmp_path):
    from lakeshore.plans.layouts import columnar_copies

    d = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    # Otherwise a table this small is stored in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copies = columnar_copies(d, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    one_day = F.col("delivery_date") == dt.date(2020, 3, 2)
    for name in ("parquet", "orc"):
        found = copies[name].where(one_day).select("delivery_id", "delivery_date")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            assert len(found.collect()) == d.where(one_day).count() > 0
        finally:
            spark.conf.unset("spark.sql.adaptive.enabled")
        scan = found._jdf.queryExecution().executedPlan()
        while not scan.children().isEmpty():
            scan = scan.children().head()
        assert scan.metrics().apply("numOutputRows").value() < d.count() / 2, name


def test_comparing_copies_counts_repeats(spark):
    from lakeshore.sources.formats import compare_copy

    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert compare_copy(a, a) == (3, True)
    assert compare_copy(a, a.distinct()) == (2, False)
    assert compare_copy(a, a.unionByName(a.limit(1))) == (4, False)
    assert compare_copy(a.limit(0), a.limit(0)) == (0, True)


def test_accounts_leave_no_rows_in_a_currency_they_left(spark, tmp_path):
    change = "account_id long, lsn long, op string, changed_at timestamp, owner_name string, currency string, " \
             "balance decimal(18,2), tier string"
    early, late = at("2020-05-01"), at("2021-05-01")
    log = [(1, 1, "c", early, "a", "EUR", None, None), (1, 3, "u", late, "a", "USD", None, None),
           (2, 2, "c", early, "b", None, None, None), (2, 4, "d", late, None, None, None, None)]
    data = write_tables(spark, tmp_path / "in", account_changes=(log, change))
    rows = accounts.accounts_upsert_by_currency(spark, data, out_dir=str(tmp_path / "out")).collect()
    assert {(r.key_scope, r.account_id, r.currency) for r in rows} == {("global", 1, "USD"), ("local", 1, "EUR"), ("local", 1, "USD")}
    for folder in ("currency=EUR", "currency=__HIVE_DEFAULT_PARTITION__"):
        assert spark.read.parquet(f"{tmp_path}/out/global/{folder}").count() == 0


def test_input_without_valid_rows(spark, tmp_path):
    from lakeshore.plans import weather

    quote = "exchange string, symbol string, trade_date date, price_open double, price_high double, price_low double, " \
            "price_close double, volume long, adj_close double"
    data = write_tables(spark, tmp_path, weather_lines=([("f", 1, "date,zip,temp")], "file_name string, line_no int, line string"),
                        daily_quotes=([("X", "A", dt.date(2010, 1, 4), 1.0, 1.0, 1.0, None, 1, 1.0)], quote))
    assert weather.yearly_max_temperature(spark, data).count() == 0
    assert [tuple(r) for r in quotes.best_trade_per_symbol(spark, data).collect()] == [("X", "A", None, None, 0.0)]
