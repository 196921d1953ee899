import pytest
from pyspark.sql import functions as F

from lakeshore.plans import deliveries, items
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (items.first_seen_addresses, items.FIRST_SEEN_ADDRESSES_SQL),
    (items.item_price_on_date, items.ITEM_PRICE_ON_DATE_SQL),
    (items.delivery_price_asof, items.DELIVERY_PRICE_ASOF_SQL),
    (items.item_price_validity, items.ITEM_PRICE_VALIDITY_SQL),
    (items.delivery_price_by_range, items.DELIVERY_PRICE_BY_RANGE_SQL),
    (items.latest_item_attributes, items.LATEST_ITEM_ATTRIBUTES_SQL),
    (items.items_in_both_histories, items.ITEMS_IN_BOTH_HISTORIES_SQL),
    (items.items_price_only, items.ITEMS_PRICE_ONLY_SQL),
    (items.all_known_items, items.ALL_KNOWN_ITEMS_SQL),
    (items.item_change_timeline, items.ITEM_CHANGE_TIMELINE_SQL),
    (items.address_dictionary, items.ADDRESS_DICTIONARY_SQL),
    (items.address_text_features, items.ADDRESS_TEXT_FEATURES_SQL),
    (deliveries.deliveries_with_suppliers, deliveries.DELIVERIES_WITH_SUPPLIERS_SQL),
    (deliveries.suppliers_delivery_outer, deliveries.SUPPLIERS_DELIVERY_OUTER_SQL),
    (deliveries.inactive_suppliers, deliveries.INACTIVE_SUPPLIERS_SQL),
    (deliveries.top_supplier_of_month, deliveries.TOP_SUPPLIER_OF_MONTH_SQL),
    (deliveries.suppliers_above_average, deliveries.SUPPLIERS_ABOVE_AVERAGE_SQL),
    (deliveries.max_odd_square, deliveries.MAX_ODD_SQUARE_SQL),
    (deliveries.supplier_monthly_mart, deliveries.SUPPLIER_MONTHLY_MART_SQL),
    (deliveries.stored_supplier_month, deliveries.STORED_SUPPLIER_MONTH_SQL),
    (deliveries.merge_delivery_windows, deliveries.MERGE_DELIVERY_WINDOWS_SQL),
    (deliveries.delivery_pallet_rows, deliveries.DELIVERY_PALLET_ROWS_SQL),
    (deliveries.deliveries_profile, deliveries.DELIVERIES_PROFILE_SQL),
    (deliveries.supplier_hub, deliveries.SUPPLIER_HUB_SQL),
    (deliveries.supplier_product_link, deliveries.SUPPLIER_PRODUCT_LINK_SQL),
    (deliveries.row_fingerprints, deliveries.ROW_FINGERPRINTS_SQL),
    (deliveries.join_cardinality, deliveries.JOIN_CARDINALITY_SQL),
    (deliveries.filter_placement_counts, deliveries.FILTER_PLACEMENT_COUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_item_cogroup_lists(spark, data_dir):
    got = {r.item_id: (r.prices, r.addresses) for r in items.item_cogroup(spark, data_dir).collect()}
    from tests.oracle import duck
    con = duck(data_dir)
    ids = {r[0] for r in con.execute(
        "SELECT item_id FROM item_prices UNION SELECT item_id FROM item_addresses").fetchall()}
    assert set(got) == ids
    want = dict(con.execute("""
        SELECT item_id, list(price ORDER BY actual_date, price) FROM
        (SELECT DISTINCT * FROM item_prices) WHERE price IS NOT NULL GROUP BY item_id""").fetchall())
    for k, (prices, addresses) in got.items():
        assert prices == want.get(k, [])
        assert addresses is not None


def test_address_clean_sql_and_dataframe_agree(spark, data_dir):
    df = items.address_clean_udf(spark, data_dir)
    df.createOrReplaceTempView("cleaned")
    mismatches = spark.sql(
        "SELECT count(*) FROM cleaned WHERE NOT (address_clean <=> address_clean(address))"
    ).first()[0]
    assert mismatches == 0
    again = df.select(items.address_clean_function()("address_clean").alias("twice"),
                      "address_clean")
    assert again.where(~F.col("twice").eqNullSafe(F.col("address_clean"))).count() == 0
    assert items.clean_address_text("  12  Main\tSt ") == "12 Main St"


def test_hub_rerun_adds_nothing(spark, data_dir):
    hub = deliveries.supplier_hub(spark, data_dir)
    assert deliveries.supplier_hub(spark, data_dir, existing=hub).count() == 0


def test_interval_islands_small_cases(spark):
    from lakeshore.operators.scan import keyed_interval_islands
    cases = {
        1: ([(1, 2), (2, 3), (4, 5)], [(1, 3, 2), (4, 5, 1)]),
        2: ([(1, 2), (4, 5)], [(1, 2, 1), (4, 5, 1)]),
        3: ([(2, 2), (2, 5)], [(2, 5, 2)]),
        4: ([(1, 2), (2, 3), (3, 4)], [(1, 4, 3)]),
        5: ([(1, 10), (2, 3)], [(1, 10, 2)]),
        6: ([(1, 2)], [(1, 2, 1)]),
        7: ([(5, 6), (5, 6), (1, 5), (7, 8), (7, 9), (9, 9)], [(1, 6, 3), (7, 9, 3)]),
    }
    rows = [(k, s, e) for k, (iv, _) in cases.items() for s, e in iv]
    df = spark.createDataFrame(rows, "k int, s int, e int")
    from pyspark.sql import functions as F
    # Slices of width 3 force islands to cross slice boundaries.
    got = keyed_interval_islands(df, ["k"], "s", "e", F.floor(F.col("s") / 3)).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.island_start, r.island_end, r.members))
    for k, (_, want) in cases.items():
        assert sorted(by_key[k]) == want, k


def test_validity_ranges_chain_without_gaps(spark, data_dir):
    from pyspark.sql import Window

    r = items.item_price_validity(spark, data_dir)
    w = Window.partitionBy("item_id").orderBy("valid_from")
    nxt = r.withColumn("next_from", F.lead("valid_from").over(w))
    assert nxt.where(~F.col("valid_to").eqNullSafe(F.col("next_from"))).count() == 0
    assert r.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_merged_windows_are_disjoint_and_apart(spark, data_dir):
    from pyspark.sql import Window

    m = deliveries.merge_delivery_windows(spark, data_dir)
    w = Window.partitionBy("supplier_id").orderBy("window_start")
    gaps = m.withColumn("prev_end", F.lag("window_end").over(w))
    assert gaps.where(F.col("window_start") <= F.col("prev_end")).count() == 0
