"""Money transfers between accounts: labels, bands, top-k, duplicates, data-quality rules,
deletes, bulk loads and applying transfers to account balances.

A few popular accounts receive many transfers, so per-account sums are aggregates with a
map-side partial step, and joins on account ids rely on adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import month_id, utc_date
from lakeshore.operators import changes
from lakeshore.operators.quality import duplicate_groups, repeat_rows, rule_failures
from lakeshore.operators.scan import keyed_running_sums
from lakeshore.session import reliable_checkpoint, table_name, work_path
from lakeshore.sources.storage import store_parquet
from lakeshore.sources.tables import read_table

MONEY = "decimal(28,2)"


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def transfers_delete_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete transfers where ``amount <= 0 OR src_account = dst_account`` is TRUE;
    an unknown outcome (NULL) keeps the row."""
    cond = (F.col("amount") <= 0) | (F.col("src_account") == F.col("dst_account"))
    return changes.delete_where(_transfers(spark, data_dir), cond)


TRANSFERS_DELETE_INVALID_SQL = """
SELECT * FROM transfers WHERE NOT coalesce(amount <= 0 OR src_account = dst_account, false)
"""


def low_high_sums(spark: SparkSession, data_dir: str, threshold: str = "100.00") -> DataFrame:
    """Label amounts 'low' (below the threshold) or 'high' and sum each label exactly."""
    t = _transfers(spark, data_dir).where(F.col("amount").isNotNull())
    label = F.when(F.col("amount") < F.lit(threshold).cast("decimal(18,2)"), "low") \
        .otherwise("high")
    return (t.groupBy(label.alias("label"))
            .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("n")))


LOW_HIGH_SUMS_SQL = """
SELECT CASE WHEN amount < 100.00 THEN 'low' ELSE 'high' END AS label,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS n
FROM transfers WHERE amount IS NOT NULL GROUP BY 1
"""


def largest_transfers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest distinct transfers by amount (then id), numbered 1..k."""
    t = _transfers(spark, data_dir).where(F.col("amount").isNotNull())
    order = [F.col("amount").desc(), F.col("transfer_id").asc()]
    top = top_k_distinct(t, order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "transfer_id", "src_account", "dst_account", "amount", "requested_at")


def top_k_distinct(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` distinct rows in ``order``, for an order under which identical
    rows tie (so copies sit next to each other).

    Each attempt is a top-n pass (every task keeps only its best ``n`` rows), never a
    distinct over the whole table: the best ``n`` raw rows, deduplicated, hold the top
    ``k`` distinct rows as soon as ``k`` distinct rows survive. ``n`` doubles until they
    do or the table is exhausted.
    """
    n = 2 * k
    while True:
        candidates = reliable_checkpoint(df.orderBy(*order).limit(n))
        distinct = candidates.distinct()
        if distinct.count() >= k or candidates.count() < n:
            return distinct.orderBy(*order).limit(k)
        n *= 2


LARGEST_TRANSFERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transfer_id) AS INTEGER) AS pos,
       transfer_id, src_account, dst_account, amount, requested_at
FROM (SELECT DISTINCT * FROM transfers WHERE amount IS NOT NULL)
ORDER BY amount DESC, transfer_id LIMIT 100
"""


def transfer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more transfer rows equal in all columns (NULL equal to NULL).

    Grouping compares the column values themselves, so fields never run together the way
    a concatenated key would let them.
    """
    t = _transfers(spark, data_dir)
    return (t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("transfer_id", "requested_at", "copies"))


TRANSFER_DUPLICATES_SQL = """
SELECT transfer_id, requested_at, count(*) AS copies FROM transfers
GROUP BY transfer_id, src_account, dst_account, amount, requested_at, channel
HAVING count(*) >= 2
"""


# Amount bands: name, inclusive lower bound, exclusive upper bound (NULL: none).
AMOUNT_BANDS = [
    ("micro", "0", "10"),
    ("small", "10", "100"),
    ("medium", "100", "1000"),
    ("large", "1000", "10000"),
    ("huge", "10000", None),
]


def transfer_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum distinct transfers per amount band; every band appears.

    The band table is a fixed five-row literal, so it is broadcast into a range join.
    """
    bands = spark.createDataFrame(AMOUNT_BANDS, "band string, lo string, hi string").select(
        "band", F.col("lo").cast("decimal(18,2)").alias("lo"),
        F.col("hi").cast("decimal(18,2)").alias("hi"))
    t = _transfers(spark, data_dir).distinct().where(F.col("amount").isNotNull())
    cond = (t["amount"] >= bands["lo"]) & (bands["hi"].isNull() | (t["amount"] < bands["hi"]))
    joined = t.join(F.broadcast(bands), cond)
    sums = joined.groupBy("band").agg(F.count(F.lit(1)).alias("transfers"),
                                      F.sum("amount").cast(MONEY).alias("total"))
    return (bands.select("band").join(sums, "band", "left")
            .select("band", F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
                    F.coalesce("total", F.lit(0).cast(MONEY)).alias("total")))


TRANSFER_AMOUNT_BANDS_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('micro', 0, 10), ('small', 10, 100), ('medium', 100, 1000),
                                   ('large', 1000, 10000), ('huge', 10000, NULL)),
t AS (SELECT DISTINCT * FROM transfers WHERE amount IS NOT NULL)
SELECT b.band, count(t.amount) AS transfers,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total
FROM bands b LEFT JOIN t ON t.amount >= b.lo AND (b.hi IS NULL OR t.amount < b.hi)
GROUP BY b.band
"""


def null_comparison_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by ``= NULL``, ``<> NULL``, ``IS NULL`` and ``IS NOT NULL`` on the
    destination, counted in one pass."""
    dst = F.col("dst_account")
    null = F.lit(None).cast("bigint")
    return _transfers(spark, data_dir).agg(
        F.count_if(dst == null).alias("eq_null_rows"),
        F.count_if(dst != null).alias("ne_null_rows"),
        F.count_if(dst.isNull()).alias("is_null_rows"),
        F.count_if(dst.isNotNull()).alias("not_null_rows"))


NULL_COMPARISON_FILTER_SQL = """
SELECT count(*) FILTER (WHERE dst_account = NULL) AS eq_null_rows,
       count(*) FILTER (WHERE dst_account <> NULL) AS ne_null_rows,
       count(*) FILTER (WHERE dst_account IS NULL) AS is_null_rows,
       count(*) FILTER (WHERE dst_account IS NOT NULL) AS not_null_rows
FROM transfers
"""


def transfers_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a table, load every transfer, then append the same batch again.

    Appends do no key or duplicate check, so each row ends up twice as often as in the
    source.
    """
    t = _transfers(spark, data_dir)
    name = table_name("transfers_load")
    t.limit(0).write.format("parquet").saveAsTable(name)
    spark.sql(f"TRUNCATE TABLE {name}")
    t.write.mode("append").format("parquet").saveAsTable(name)
    t.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


TRANSFERS_BULK_LOAD_SQL = "SELECT * FROM transfers UNION ALL SELECT * FROM transfers"


def _current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "account_changes")
    return changes.snapshot(log, "account_id", "lsn").select("account_id", "balance")


def validate_transfers(transfers: DataFrame, live_ids: DataFrame) -> DataFrame:
    """Each transfer with ``reason``: NULL when valid, else why it is rejected (NULL or
    non-positive amount, NULL destination, self transfer, unknown source or destination).

    Live account ids are far fewer than transfers, so they are hashed per shuffle
    partition instead of sorting the transfers for merge joins.
    """
    ids = live_ids.hint("shuffle_hash")
    checked = (transfers
               .join(ids.select(F.col("account_id").alias("src_account"),
                                F.lit(True).alias("_src_ok")), "src_account", "left")
               .join(ids.select(F.col("account_id").alias("dst_account"),
                                F.lit(True).alias("_dst_ok")), "dst_account", "left"))
    reason = (F.when(F.col("amount").isNull(), "null amount")
              .when(F.col("amount") <= 0, "non-positive amount")
              .when(F.col("dst_account").isNull(), "null destination")
              .when(F.col("src_account") == F.col("dst_account"), "self transfer")
              .when(F.col("_src_ok").isNull(), "unknown source")
              .when(F.col("_dst_ok").isNull(), "unknown destination"))
    return checked.withColumn("reason", reason).drop("_src_ok", "_dst_ok")


def apply_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balances after applying every valid transfer to the current accounts.

    A transfer is valid when its amount is positive, both accounts are distinct, known
    and live; otherwise it is rejected whole and written with its reason. Valid transfers
    become two signed legs, summed per account (partial aggregation absorbs popular
    accounts) and added to the opening balance. The sum of balances is conserved.
    """
    base = out_dir or work_path(spark, "apply_transfers")
    accounts = _current_accounts(spark, data_dir)
    flagged = validate_transfers(_transfers(spark, data_dir).distinct(),
                                 accounts.select("account_id"))
    flagged = reliable_checkpoint(flagged)
    flagged.where(F.col("reason").isNotNull()).write.parquet(f"{base}/rejected")
    valid = flagged.where(F.col("reason").isNull())
    legs = valid.select(F.explode(F.array(
        F.struct(F.col("src_account").alias("account_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("dst_account").alias("account_id"), F.col("amount").alias("delta")),
    )).alias("leg")).select("leg.*")
    deltas = legs.groupBy("account_id").agg(F.sum("delta").alias("delta"))
    before = F.coalesce(F.col("balance"), F.lit(0)).cast(MONEY)
    return (accounts.join(deltas, "account_id", "left")
            .select("account_id", before.alias("balance_before"),
                    (before + F.coalesce(F.col("delta"), F.lit(0))).cast(MONEY)
                    .alias("balance_after")))


APPLY_TRANSFERS_SQL = """
WITH acc AS (
  SELECT account_id, balance FROM (
    SELECT * FROM (SELECT DISTINCT * FROM account_changes)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1) WHERE op <> 'd'),
t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT t.* FROM t WHERE amount IS NOT NULL AND amount > 0 AND dst_account IS NOT NULL
      AND src_account <> dst_account
      AND src_account IN (SELECT account_id FROM acc) AND dst_account IN (SELECT account_id FROM acc)),
legs AS (SELECT src_account AS account_id, -amount AS delta FROM v
         UNION ALL SELECT dst_account, amount FROM v),
d AS (SELECT account_id, sum(delta) AS delta FROM legs GROUP BY 1)
SELECT acc.account_id, CAST(coalesce(balance, 0) AS DECIMAL(28,2)) AS balance_before,
       CAST(coalesce(balance, 0) + coalesce(d.delta, 0) AS DECIMAL(28,2)) AS balance_after
FROM acc LEFT JOIN d ON acc.account_id = d.account_id
"""

QUALITY_RULES = ["null_dst", "null_amount", "nonpositive_amount", "self_transfer",
                 "unknown_src", "unknown_dst", "duplicate_row"]


def transfers_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows failing each data-quality rule, counted per rule; failing rows are written to a
    quarantine table with the rule name (a row failing several rules appears once per
    rule)."""
    base = out_dir or work_path(spark, "transfers_quality")
    t = _transfers(spark, data_dir)
    known = read_table(spark, data_dir, "account_changes").select("account_id").distinct()
    cols = t.columns
    flagged = (t.join(known.select(F.col("account_id").alias("src_account"),
                                   F.lit(True).alias("_src_known")), "src_account", "left")
               .join(known.select(F.col("account_id").alias("dst_account"),
                                  F.lit(True).alias("_dst_known")), "dst_account", "left"))
    rules = {
        "null_dst": F.col("dst_account").isNull(),
        "null_amount": F.col("amount").isNull(),
        "nonpositive_amount": F.col("amount") <= 0,
        "self_transfer": F.col("src_account") == F.col("dst_account"),
        "unknown_src": F.col("src_account").isNotNull() & F.col("_src_known").isNull(),
        "unknown_dst": F.col("dst_account").isNotNull() & F.col("_dst_known").isNull(),
    }
    row_failures = rule_failures(flagged, rules).select(*cols, "rule")
    # Identical rows: a group of k copies contributes k-1 failing rows. Groups come from
    # a partial aggregate and the k-1 copies are regenerated spread over tasks, so even a
    # group holding a large share of the table is never one task's work.
    groups = duplicate_groups(t, cols).withColumn("extra", F.col("copies") - 1).drop("copies")
    dup_failures = repeat_rows(groups, "extra").select(*cols, F.lit("duplicate_row").alias("rule"))
    failures = row_failures.unionByName(dup_failures)
    stored = store_parquet(failures, f"{base}/quarantine")
    counts = stored.groupBy("rule").agg(F.count(F.lit(1)).alias("failing_rows"))
    all_rules = spark.createDataFrame([(r,) for r in QUALITY_RULES], "rule string")
    return (all_rules.join(counts, "rule", "left")
            .select("rule", F.coalesce("failing_rows", F.lit(0)).cast("bigint")
                    .alias("failing_rows")))


TRANSFERS_QUALITY_SQL = """
WITH known AS (SELECT DISTINCT account_id FROM account_changes),
g AS (SELECT count(*) AS k FROM transfers
      GROUP BY transfer_id, src_account, dst_account, amount, requested_at, channel)
SELECT 'null_dst' AS rule, (SELECT count(*) FROM transfers WHERE dst_account IS NULL) AS failing_rows
UNION ALL SELECT 'null_amount', (SELECT count(*) FROM transfers WHERE amount IS NULL)
UNION ALL SELECT 'nonpositive_amount', (SELECT count(*) FROM transfers WHERE amount <= 0)
UNION ALL SELECT 'self_transfer', (SELECT count(*) FROM transfers WHERE src_account = dst_account)
UNION ALL SELECT 'unknown_src', (SELECT count(*) FROM transfers WHERE src_account IS NOT NULL
                                 AND src_account NOT IN (SELECT account_id FROM known))
UNION ALL SELECT 'unknown_dst', (SELECT count(*) FROM transfers WHERE dst_account IS NOT NULL
                                 AND dst_account NOT IN (SELECT account_id FROM known))
UNION ALL SELECT 'duplicate_row', (SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) FROM g)
"""


def transfer_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: distinct transfers with a positive amount, their total, the share of
    the grand total, and whether the channel total is above the mean channel total.

    Written as SQL over the transfers DataFrame: a CTE, a derived table and scalar
    subqueries, evaluated once each by the planner.
    """
    return spark.sql(
        """
        WITH valid AS (
          SELECT DISTINCT * FROM {transfers} WHERE amount IS NOT NULL AND amount > 0
        )
        SELECT channel, transfers, total,
               CAST(total AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM valid) AS share,
               total > (SELECT avg(t) FROM (SELECT sum(amount) AS t FROM valid GROUP BY channel))
                 AS above_average
        FROM (SELECT channel, count(*) AS transfers,
                     CAST(sum(amount) AS DECIMAL(28,2)) AS total
              FROM valid GROUP BY channel) per_channel
        """,
        transfers=_transfers(spark, data_dir))


TRANSFER_CHANNEL_REPORT_SQL = """
WITH valid AS (SELECT DISTINCT * FROM transfers WHERE amount IS NOT NULL AND amount > 0)
SELECT channel, transfers, total,
       CAST(total AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM valid) AS share,
       total > (SELECT avg(t) FROM (SELECT sum(amount) AS t FROM valid GROUP BY channel)) AS above_average
FROM (SELECT channel, count(*) AS transfers, CAST(sum(amount) AS DECIMAL(28,2)) AS total
      FROM valid GROUP BY channel) per_channel
"""


def transfer_velocity_alerts(spark: SparkSession, data_dir: str,
                             threshold: str = "5000.00") -> DataFrame:
    """Transfers at which the source account's sent amount over the preceding 24 hours
    (inclusive, this transfer included) exceeds ``threshold``: a velocity alert.

    Distinct transfers with a positive amount; the rolling window is computed in day
    slices per account (each transfer also joins the next day's slice as context), so a
    popular account is spread over its days.
    """
    from lakeshore.operators.scan import keyed_rolling

    t = (_transfers(spark, data_dir).distinct()
         .where(F.col("amount").isNotNull() & (F.col("amount") > 0)))
    rolled = keyed_rolling(t, ["src_account"], "requested_at", 86_400_000_000,
                           {"rolling_amount": F.sum("amount"),
                            "rolling_count": F.count(F.lit(1))})
    return (rolled.where(F.col("rolling_amount") > F.lit(threshold).cast("decimal(18,2)"))
            .select("src_account", "transfer_id", "requested_at", "amount",
                    F.col("rolling_amount").cast(MONEY).alias("rolling_amount"),
                    "rolling_count"))


TRANSFER_VELOCITY_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers WHERE amount IS NOT NULL AND amount > 0),
r AS (SELECT *, sum(amount) OVER w AS rolling_amount, count(*) OVER w AS rolling_count
      FROM t WINDOW w AS (PARTITION BY src_account ORDER BY requested_at
                          RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW))
SELECT src_account, transfer_id, requested_at, amount,
       CAST(rolling_amount AS DECIMAL(28,2)) AS rolling_amount, rolling_count
FROM r WHERE rolling_amount > 5000.00
"""


MICROS_PER_HOUR = 3_600_000_000


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every current account with valid transfers: opening and closing
    balance, money received and sent, and the lowest balance right after any transfer.

    Transfers count in order of (requested_at, transfer_id). The running balance is followed
    within each hour of an account and carried from hour to hour as a sum, so an account with
    very many transfers is spread over its hours.
    """
    accounts = _current_accounts(spark, data_dir)
    valid = validate_transfers(_transfers(spark, data_dir).distinct(), accounts.select("account_id")).where(
        F.col("reason").isNull())
    legs = valid.select("transfer_id", "requested_at", F.explode(F.array(
        F.struct(F.col("src_account").alias("account_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("dst_account").alias("account_id"), F.col("amount").alias("delta")),
    )).alias("leg")).select("transfer_id", "requested_at", "leg.*")
    delta = F.col("delta")
    hour = F.floor(F.unix_micros("requested_at") / F.lit(MICROS_PER_HOUR))
    hours = keyed_running_sums(
        legs, ["account_id"], [F.col("requested_at"), F.col("transfer_id")], hour, "delta",
        {"month_id": F.min(month_id(utc_date("requested_at"))), "transfers": F.count(F.lit(1)),
         "received": F.sum(F.greatest(delta, F.lit(0))), "sent": F.sum(F.greatest(-delta, F.lit(0)))})
    months = hours.groupBy("account_id", "month_id").agg(
        F.min_by("before", "slice").alias("before"), F.sum("received").alias("received"),
        F.sum("sent").alias("sent"), F.sum("transfers").alias("transfers"), F.min("lowest").alias("lowest"))
    start = F.coalesce("balance", F.lit(0))
    opening = start + F.col("before")
    return months.join(accounts, "account_id").select(
        "account_id", "month_id", opening.cast(MONEY).alias("opening_balance"),
        F.col("received").cast(MONEY).alias("received"), F.col("sent").cast(MONEY).alias("sent"),
        (opening + F.col("received") - F.col("sent")).cast(MONEY).alias("closing_balance"), "transfers",
        (start + F.col("lowest")).cast(MONEY).alias("lowest_balance"))


ACCOUNT_STATEMENTS_SQL = """
WITH acc AS (
  SELECT account_id, coalesce(balance, 0) AS balance FROM (SELECT DISTINCT * FROM account_changes)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1),
live AS (SELECT account_id, balance FROM acc SEMI JOIN (
  SELECT account_id FROM (SELECT DISTINCT account_id, lsn, op FROM account_changes)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1 AND op <> 'd') USING (account_id)),
v AS (SELECT DISTINCT * FROM transfers
      WHERE amount > 0 AND dst_account <> src_account
        AND src_account IN (SELECT account_id FROM live) AND dst_account IN (SELECT account_id FROM live)),
legs AS (SELECT src_account AS account_id, -amount AS delta, requested_at, transfer_id FROM v
         UNION ALL SELECT dst_account, amount, requested_at, transfer_id FROM v),
r AS (SELECT legs.*, balance + sum(delta) OVER (PARTITION BY account_id ORDER BY requested_at, transfer_id) AS after,
             CAST(strftime(requested_at AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS month_id
      FROM legs JOIN live USING (account_id))
SELECT account_id, month_id,
       CAST(arg_min(after - delta, (requested_at, transfer_id)) AS DECIMAL(28,2)) AS opening_balance,
       CAST(sum(greatest(delta, 0)) AS DECIMAL(28,2)) AS received,
       CAST(sum(greatest(-delta, 0)) AS DECIMAL(28,2)) AS sent,
       CAST(arg_max(after, (requested_at, transfer_id)) AS DECIMAL(28,2)) AS closing_balance,
       count(*) AS transfers, CAST(min(after) AS DECIMAL(28,2)) AS lowest_balance
FROM r GROUP BY account_id, month_id
"""
