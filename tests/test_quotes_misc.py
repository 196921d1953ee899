import pytest

from lakeshore.plans import deliveries, items, quotes, school, texts
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (quotes.distinct_quotes, quotes.DISTINCT_QUOTES_SQL),
    (quotes.last_dividend_per_key, quotes.LAST_DIVIDEND_PER_KEY_SQL),
    (quotes.symbol_close_rank, quotes.SYMBOL_CLOSE_RANK_SQL),
    (quotes.quote_prev_next, quotes.QUOTE_PREV_NEXT_SQL),
    (quotes.moving_average_close, quotes.MOVING_AVERAGE_CLOSE_SQL),
    (quotes.dividend_day_moves, quotes.DIVIDEND_DAY_MOVES_SQL),
    (quotes.best_trade_per_symbol, quotes.BEST_TRADE_PER_SYMBOL_SQL),
    (quotes.top_symbols_per_exchange, quotes.TOP_SYMBOLS_PER_EXCHANGE_SQL),
    (quotes.quote_missing_days, quotes.QUOTE_MISSING_DAYS_SQL),
    (quotes.quotes_normalize, quotes.QUOTES_NORMALIZE_SQL),
    (quotes.column_dependency, quotes.COLUMN_DEPENDENCY_SQL),
    (school.strong_students, school.STRONG_STUDENTS_SQL),
    (texts.word_count, texts.WORD_COUNT_SQL),
    (items.item_price_satellite, items.ITEM_PRICE_SATELLITE_SQL),
    (deliveries.ordered_slow_enrichment, deliveries.ORDERED_SLOW_ENRICHMENT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_normalized_quotes_join_back(spark, data_dir, tmp_path):
    symbols = quotes.quotes_normalize(spark, data_dir, out_dir=str(tmp_path / "facts"))
    facts = spark.read.parquet(str(tmp_path / "facts"))
    original = spark.read.parquet(f"{data_dir}/daily_quotes.parquet")
    rebuilt = facts.join(symbols.select("symbol_key", "exchange", "symbol"), "symbol_key") \
        .select(*original.columns)
    assert rebuilt.exceptAll(original).isEmpty() and original.exceptAll(rebuilt).isEmpty()
