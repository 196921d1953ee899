"""Daily stock quotes and dividends: deduplication, per-symbol windows, day rankings,
dividend-day moves, best trades, volume leaders, calendar gaps and normalisation.

Quotes are keyed by (exchange, symbol, trade_date). A symbol has at most one row per
trading day, so per-symbol windows are bounded by the calendar, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import day_start_utc, month_id
from lakeshore.operators.aggregates import top_k_per_group
from lakeshore.operators.dedup import last_per_key
from lakeshore.operators.modelling import normalize
from lakeshore.operators.quality import dependency_share
from lakeshore.operators.scan import keyed_ranks
from lakeshore.operators.temporal import next_join
from lakeshore.session import work_path
from lakeshore.sources.tables import read_table

SYMBOL = ["exchange", "symbol"]
QUOTE_KEY = ["exchange", "symbol", "trade_date"]


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def kept_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (exchange, symbol, trade_date): the larger close (NULL lowest), then the
    larger volume; exact repeats count once."""
    return last_per_key(quotes, QUOTE_KEY, ["price_close", "volume"])


KEPT_QUOTES_SQL = """
WITH kept AS (SELECT * FROM (SELECT DISTINCT * FROM daily_quotes)
  QUALIFY row_number() OVER (PARTITION BY exchange, symbol, trade_date
    ORDER BY price_close DESC NULLS LAST, volume DESC NULLS LAST, price_open DESC,
             price_high DESC, price_low DESC, adj_close DESC) = 1)
"""


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quotes without exact repeats (all nine columns, NULL equal to NULL)."""
    return _quotes(spark, data_dir).distinct()


DISTINCT_QUOTES_SQL = "SELECT DISTINCT * FROM daily_quotes"


def last_dividend_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dividend per (exchange, symbol, ex_date): latest announcement, then larger."""
    d = read_table(spark, data_dir, "dividends")
    return last_per_key(d, ["exchange", "symbol", "ex_date"], ["announced_at", "dividend"]) \
        .select("exchange", "symbol", "ex_date", "dividend", "announced_at")


LAST_DIVIDEND_PER_KEY_SQL = """
SELECT exchange, symbol, ex_date, dividend, announced_at FROM dividends
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ex_date
                           ORDER BY announced_at DESC, dividend DESC) = 1
"""


def symbol_close_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, every distinct quote ranked by close, with gaps and densely.

    A day holds one row per listed symbol, which grows with the market, so ranks are
    computed per (day, whole-unit price band) and offset by the bands above it.
    """
    q = (_quotes(spark, data_dir).distinct().where(F.col("price_close").isNotNull())
         .select("trade_date", "exchange", "symbol", "price_close"))
    band = F.when(F.isnan("price_close"), F.lit(2**62)).otherwise(F.floor("price_close"))
    ranked = keyed_ranks(q, ["trade_date"], "price_close", band, "close_rank", "dense_rank")
    return ranked.select("trade_date", "exchange", "symbol", "price_close", "close_rank",
                         "dense_rank")


SYMBOL_CLOSE_RANK_SQL = """
SELECT trade_date, exchange, symbol, price_close,
       CAST(rank() OVER w AS INTEGER) AS close_rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM (SELECT DISTINCT * FROM daily_quotes WHERE price_close IS NOT NULL)
WINDOW w AS (PARTITION BY trade_date ORDER BY price_close DESC)
"""


def quote_prev_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept quote with the previous and next row's close of the same symbol."""
    q = kept_quotes(_quotes(spark, data_dir))
    w = Window.partitionBy(*SYMBOL).orderBy("trade_date")
    return q.select(*QUOTE_KEY, "price_close",
                    F.lag("price_close").over(w).alias("prev_close"),
                    F.lead("price_close").over(w).alias("next_close"))


QUOTE_PREV_NEXT_SQL = KEPT_QUOTES_SQL + """
SELECT exchange, symbol, trade_date, price_close,
       lag(price_close) OVER w AS prev_close, lead(price_close) OVER w AS next_close
FROM kept WINDOW w AS (PARTITION BY exchange, symbol ORDER BY trade_date)
"""


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row moving mean, minimum and maximum of each symbol's close."""
    q = kept_quotes(_quotes(spark, data_dir))
    w = Window.partitionBy(*SYMBOL).orderBy("trade_date").rowsBetween(-4, 0)
    c = F.col("price_close")
    return q.select(*QUOTE_KEY, F.avg(c).over(w).alias("avg5"), F.min(c).over(w).alias("min5"),
                    F.max(c).over(w).alias("max5"))


MOVING_AVERAGE_CLOSE_SQL = KEPT_QUOTES_SQL + """
SELECT exchange, symbol, trade_date, avg(price_close) OVER w AS avg5,
       min(price_close) OVER w AS min5, max(price_close) OVER w AS max5
FROM kept WINDOW w AS (PARTITION BY exchange, symbol ORDER BY trade_date
                       ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def dividend_day_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus open and the dividend on each quote day that paid a dividend.

    The dividend side is one row per key; Spark broadcasts it when its measured size is
    small and shuffles both sides otherwise.
    """
    div = last_per_key(read_table(spark, data_dir, "dividends"),
                       ["exchange", "symbol", "ex_date"], ["announced_at", "dividend"])
    q = _quotes(spark, data_dir).distinct()
    j = q.join(div.select("exchange", "symbol", F.col("ex_date").alias("trade_date"), "dividend"),
               QUOTE_KEY)
    return j.select(*QUOTE_KEY, (F.col("price_close") - F.col("price_open")).alias("move"),
                    "dividend")


DIVIDEND_DAY_MOVES_SQL = """
WITH d AS (SELECT * FROM dividends QUALIFY row_number() OVER (
             PARTITION BY exchange, symbol, ex_date ORDER BY announced_at DESC, dividend DESC) = 1)
SELECT q.exchange, q.symbol, q.trade_date, q.price_close - q.price_open AS move, d.dividend
FROM (SELECT DISTINCT * FROM daily_quotes) q
JOIN d ON q.exchange = d.exchange AND q.symbol = d.symbol AND q.trade_date = d.ex_date
"""


def best_trade_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the buy day and later sell day with the largest gain in close.

    For each candidate sell row, the cheapest earlier close (latest day among equal
    lows) comes from a running minimum over strictly earlier days; the best sell is the
    largest gain, earliest day first. No gain above zero gives (NULL, NULL, 0.0), and so does
    a symbol without any known close.
    """
    pairs = (_quotes(spark, data_dir)
             .select(*SYMBOL, "trade_date", "price_close").distinct()
             .withColumn("_d", F.unix_date("trade_date")))
    earlier = (Window.partitionBy(*SYMBOL).orderBy("_d")
               .rangeBetween(Window.unboundedPreceding, -1))
    low = F.min(F.when(F.col("price_close").isNotNull(), F.struct(
        F.col("price_close").alias("c"), (-F.col("_d")).alias("nd")))).over(earlier)
    cand = pairs.withColumn("_low", low).withColumn(
        "_profit", F.col("price_close") - F.col("_low.c"))
    best = cand.groupBy(*SYMBOL).agg(F.max_by(
        F.struct(F.date_from_unix_date(-F.col("_low.nd")).alias("buy_date"),
                 F.col("trade_date").alias("sell_date"), F.col("_profit").alias("profit")),
        F.struct(F.coalesce("_profit", F.lit(float("-inf"))).alias("p"),
                 (-F.col("_d")).alias("nd"))).alias("b"))
    gain = F.col("b.profit") > 0
    return best.select(*SYMBOL, F.when(gain, F.col("b.buy_date")).alias("buy_date"),
                       F.when(gain, F.col("b.sell_date")).alias("sell_date"),
                       F.when(gain, F.col("b.profit")).otherwise(F.lit(0.0)).alias("profit"))


BEST_TRADE_PER_SYMBOL_SQL = """
WITH p AS (SELECT DISTINCT exchange, symbol, trade_date, price_close FROM daily_quotes
           WHERE price_close IS NOT NULL),
t AS (SELECT s.exchange, s.symbol, b.trade_date AS buy_date, s.trade_date AS sell_date,
             s.price_close - b.price_close AS profit, b.price_close AS buy_close
      FROM p s JOIN p b ON s.exchange = b.exchange AND s.symbol = b.symbol
       AND b.trade_date < s.trade_date),
best AS (SELECT * FROM t WHERE profit > 0 QUALIFY row_number() OVER (
           PARTITION BY exchange, symbol ORDER BY profit DESC, sell_date, buy_close, buy_date DESC) = 1)
SELECT k.exchange, k.symbol, best.buy_date, best.sell_date, coalesce(best.profit, 0.0) AS profit
FROM (SELECT DISTINCT exchange, symbol FROM daily_quotes) k
LEFT JOIN best ON k.exchange = best.exchange AND k.symbol = best.symbol
"""


def top_symbols_per_exchange(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per exchange and month, the ``k`` symbols with the highest traded volume."""
    q = _quotes(spark, data_dir).distinct().withColumn("month_id", month_id("trade_date"))
    totals = q.groupBy("exchange", "month_id", "symbol").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"))
    top = top_k_per_group(totals, ["exchange", "month_id"], k,
                          [F.col("total_volume").desc(), F.col("symbol").asc()])
    return top.select("exchange", "month_id", "pos", "symbol", "total_volume")


TOP_SYMBOLS_PER_EXCHANGE_SQL = """
WITH t AS (SELECT exchange, CAST(year(trade_date) * 100 + month(trade_date) AS INTEGER) AS month_id,
                  symbol, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
           FROM (SELECT DISTINCT * FROM daily_quotes) GROUP BY 1, 2, 3)
SELECT exchange, month_id, CAST(pos AS INTEGER) AS pos, symbol, total_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, month_id
                               ORDER BY total_volume DESC, symbol) AS pos FROM t)
WHERE pos <= 3
"""


def quote_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays strictly between a symbol's first and last quote with no quote row."""
    q = _quotes(spark, data_dir).select(*SYMBOL, "trade_date")
    span = q.groupBy(*SYMBOL).agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = span.where(F.datediff("hi", "lo") > 1).select(
        *SYMBOL, F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))
        .alias("missing_date"))
    weekdays = days.where(~F.dayofweek("missing_date").isin(1, 7))
    return weekdays.join(q.withColumnRenamed("trade_date", "missing_date"),
                         [*SYMBOL, "missing_date"], "left_anti")


QUOTE_MISSING_DAYS_SQL = """
WITH s AS (SELECT exchange, symbol, min(trade_date) AS lo, max(trade_date) AS hi
           FROM daily_quotes GROUP BY 1, 2),
d AS (SELECT exchange, symbol, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE)
             AS missing_date FROM s WHERE hi - lo > 1)
SELECT * FROM d WHERE dayofweek(missing_date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.exchange = d.exchange
                  AND q.symbol = d.symbol AND q.trade_date = d.missing_date)
"""


def quotes_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split symbol attributes out of the quotes: a symbol table keyed by a hash of
    (exchange, symbol), and a fact table (written) that carries only that key."""
    q = _quotes(spark, data_dir)
    symbols, facts = normalize(q, SYMBOL, "symbol_key", "trade_date")
    facts.write.parquet(out_dir or work_path(spark, "quote_facts"))
    return symbols


QUOTES_NORMALIZE_SQL = """
SELECT md5(exchange || '|' || symbol) AS symbol_key, exchange, symbol,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_quotes GROUP BY exchange, symbol
"""


def column_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose determinant value has exactly one dependent value: zip to city
    in the zip lookup, and symbol to exchange in the quotes."""
    out = None
    for table, a, b in (("zip_cities", "zip", "city"), ("daily_quotes", "symbol", "exchange")):
        row = dependency_share(read_table(spark, data_dir, table), a, b).select(
            F.lit(table).alias("table_name"), F.lit(a).alias("determinant"),
            F.lit(b).alias("dependent"), "share")
        out = row if out is None else out.unionByName(row)
    return out


COLUMN_DEPENDENCY_SQL = """
SELECT 'zip_cities' AS table_name, 'zip' AS determinant, 'city' AS dependent,
       sum(CASE WHEN nb = 1 THEN n ELSE 0 END) / sum(n) AS share
FROM (SELECT zip, count(*) AS n, count(DISTINCT coalesce(city, chr(0) || 'null')) AS nb
      FROM zip_cities GROUP BY zip)
UNION ALL
SELECT 'daily_quotes', 'symbol', 'exchange', sum(CASE WHEN nb = 1 THEN n ELSE 0 END) / sum(n)
FROM (SELECT symbol, count(*) AS n, count(DISTINCT coalesce(exchange, chr(0) || 'null')) AS nb
      FROM daily_quotes GROUP BY symbol)
"""


def quote_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekday from a symbol's first to its last quote, with the latest known close
    carried forward and ``filled`` marking days without a quoted close.

    A per-symbol calendar spine joined to the kept quotes, then a forward fill (last
    non-NULL close over earlier days); a symbol's window spans its trading days only.
    """
    q = kept_quotes(_quotes(spark, data_dir)).select(*QUOTE_KEY, "price_close")
    span = q.groupBy(*SYMBOL).agg(F.min("trade_date").alias("lo"),
                                  F.max("trade_date").alias("hi"))
    spine = (span.select(*SYMBOL, F.explode(F.sequence("lo", "hi")).alias("trade_date"))
             .where(~F.dayofweek("trade_date").isin(1, 7))
             .unionByName(q.select(*QUOTE_KEY)).distinct())
    days = spine.join(q, QUOTE_KEY, "left")
    w = (Window.partitionBy(*SYMBOL).orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return days.select(*QUOTE_KEY, F.last("price_close", ignorenulls=True).over(w).alias("close"),
                       F.col("price_close").isNull().alias("filled"))


QUOTE_GAP_FILL_SQL = KEPT_QUOTES_SQL + """
, span AS (SELECT exchange, symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM kept GROUP BY 1, 2),
spine AS (
  SELECT exchange, symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date
  FROM span),
days AS (SELECT * FROM spine WHERE dayofweek(trade_date) NOT IN (0, 6)
         UNION SELECT exchange, symbol, trade_date FROM kept)
SELECT d.exchange, d.symbol, d.trade_date,
       last_value(k.price_close IGNORE NULLS) OVER (PARTITION BY d.exchange, d.symbol ORDER BY d.trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       k.price_close IS NULL AS filled
FROM days d LEFT JOIN kept k USING (exchange, symbol, trade_date)
"""


def dividend_yield_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and calendar year of the ex-date: dividends paid (latest announcement
    per key, zero dividends kept), their total, the average close on those ex-dates that
    have a quote, and the yield = total / average close (NULL without a quoted close)."""
    div = last_per_key(read_table(spark, data_dir, "dividends"),
                       ["exchange", "symbol", "ex_date"], ["announced_at", "dividend"])
    closes = kept_quotes(_quotes(spark, data_dir)).select(
        *SYMBOL, F.col("trade_date").alias("ex_date"), "price_close")
    joined = div.join(closes, [*SYMBOL, "ex_date"], "left")
    per_year = joined.groupBy(*SYMBOL, F.year("ex_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("dividends"), F.sum("dividend").alias("total_dividend"),
        F.avg("price_close").alias("avg_close"))
    return per_year.withColumn(
        "dividend_yield", F.when(F.col("avg_close") != 0,
                                 F.col("total_dividend") / F.col("avg_close")))


DIVIDEND_YIELD_BY_SYMBOL_SQL = KEPT_QUOTES_SQL + """
, d AS (SELECT * FROM dividends QUALIFY row_number() OVER (
          PARTITION BY exchange, symbol, ex_date ORDER BY announced_at DESC, dividend DESC) = 1),
j AS (SELECT d.exchange, d.symbol, d.ex_date, d.dividend, k.price_close FROM d
      LEFT JOIN kept k ON d.exchange = k.exchange AND d.symbol = k.symbol AND d.ex_date = k.trade_date)
SELECT exchange, symbol, CAST(year(ex_date) AS INTEGER) AS year, count(*) AS dividends,
       sum(dividend) AS total_dividend, avg(price_close) AS avg_close,
       CASE WHEN avg(price_close) <> 0 THEN sum(dividend) / avg(price_close) END AS dividend_yield
FROM j GROUP BY 1, 2, 3
"""


def daily_closes(quotes: DataFrame) -> DataFrame:
    """The highest known close per exchange, symbol and trade date."""
    known = quotes.where(F.col("price_close").isNotNull() & ~F.isnan("price_close"))
    return known.groupBy(*QUOTE_KEY).agg(F.max("price_close").alias("close"))


DAILY_CLOSES_SQL = """
WITH closes AS (SELECT exchange, symbol, trade_date, max(price_close) AS close FROM daily_quotes
                WHERE price_close IS NOT NULL AND NOT isnan(price_close) GROUP BY ALL)
"""


def symbol_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one unit of each symbol grew to from its first to its last quote, without dividends
    and with all of them reinvested.

    A dividend buys at the close of the first quote day at or after its ex-date, so each one is
    joined to the next quote; the growth of those days is multiplied up per symbol.
    """
    quotes = daily_closes(_quotes(spark, data_dir).where("price_close > 0"))
    symbols = quotes.groupBy(*SYMBOL).agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        (F.max_by("close", "trade_date") / F.min_by("close", "trade_date")).alias("price_growth"))
    key = F.struct(*SYMBOL).alias("key")
    paid = last_dividend_per_key(spark, data_dir).select(key, "dividend", day_start_utc("ex_date").alias("paid_at"))
    days = quotes.select(key, "close", "trade_date", day_start_utc("trade_date").alias("quoted_at"))
    bought = next_join(paid, days, "key", "paid_at", "key", "quoted_at", ["close", "trade_date"])
    growth = (bought.where(F.col("trade_date").isNotNull()).groupBy("key.exchange", "key.symbol", "trade_date")
              .agg((1 + F.sum("dividend") / F.max("close")).alias("factor"))
              .join(symbols.select(*SYMBOL, "first_date"), SYMBOL).where("trade_date > first_date")
              .groupBy(*SYMBOL).agg(F.product("factor").alias("reinvested")))
    return symbols.join(growth, SYMBOL, "left").select(
        *SYMBOL, "first_date", "last_date", "price_growth",
        (F.col("price_growth") * F.coalesce("reinvested", F.lit(1.0))).alias("total_growth"))


SYMBOL_TOTAL_RETURN_SQL = DAILY_CLOSES_SQL + """
, q AS (SELECT * FROM closes WHERE close > 0),
s AS (SELECT exchange, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
             arg_max(close, trade_date) / arg_min(close, trade_date) AS price_growth FROM q GROUP BY ALL),
d AS (SELECT exchange, symbol, ex_date, dividend FROM dividends
      QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ex_date
                                 ORDER BY announced_at DESC, dividend DESC) = 1),
b AS (SELECT d.exchange, d.symbol, q.trade_date, 1 + sum(dividend) / max(close) AS factor
      FROM d ASOF JOIN q ON d.exchange = q.exchange AND d.symbol = q.symbol AND d.ex_date <= q.trade_date
      GROUP BY ALL)
SELECT s.exchange, s.symbol, first_date, last_date, price_growth,
       price_growth * coalesce(product(factor), 1) AS total_growth
FROM s LEFT JOIN b ON s.exchange = b.exchange AND s.symbol = b.symbol AND b.trade_date > first_date
GROUP BY s.exchange, s.symbol, first_date, last_date, price_growth
"""


def symbol_year_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and year the twelve month-end closes, and what follows from that list: the
    quarter-end closes, the extremes, the months that rose and whether it held its start.

    A month without a close stays NULL in its place.
    """
    months = (daily_closes(_quotes(spark, data_dir))
              .groupBy(*SYMBOL, F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))
              .agg(F.max_by("close", "trade_date").alias("close")))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "close")))
    sheet = months.groupBy(*SYMBOL, "year").agg(by_month.alias("m")).select(
        *SYMBOL, "year", F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.try_element_at("m", i)).alias("closes"))
    closes = F.col("closes")
    known = F.array_compact(closes)
    rose = F.filter(F.arrays_zip(F.slice(closes, 1, 11).alias("a"), F.slice(closes, 2, 11).alias("b")), lambda x: x.b > x.a)
    return sheet.select(
        *SYMBOL, "year", closes.alias("month_closes"), F.filter(closes, lambda _, i: i % 3 == 2).alias("quarter_closes"),
        F.array_max(closes).alias("highest"), F.array_min(closes).alias("lowest"), F.size(rose).alias("up_months"),
        F.forall(known, lambda x: x >= F.get(known, F.lit(0))).alias("held_start"))


SYMBOL_YEAR_SHEET_SQL = DAILY_CLOSES_SQL + """
, m AS (SELECT exchange, symbol, CAST(year(trade_date) AS INTEGER) AS year, month(trade_date) AS month,
               arg_max(close, trade_date) AS close FROM closes GROUP BY ALL),
s AS (SELECT DISTINCT exchange, symbol, year FROM m),
f AS (SELECT s.*, i AS month, close FROM s CROSS JOIN range(1, 13) r(i)
      LEFT JOIN m ON m.exchange = s.exchange AND m.symbol = s.symbol AND m.year = s.year AND m.month = i),
p AS (SELECT *, lag(close) OVER (PARTITION BY exchange, symbol, year ORDER BY month) AS before,
             first_value(close IGNORE NULLS) OVER (PARTITION BY exchange, symbol, year ORDER BY month
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS start FROM f)
SELECT exchange, symbol, year, list(close ORDER BY month) AS month_closes,
       list(close ORDER BY month) FILTER (WHERE month % 3 = 0) AS quarter_closes, max(close) AS highest,
       min(close) AS lowest, CAST(count(*) FILTER (WHERE close > before) AS INTEGER) AS up_months,
       bool_and(close >= start) AS held_start
FROM p GROUP BY ALL
"""
