"""Bank accounts kept as a change feed: current state, time travel, incremental reads,
diffs, expiry, upserts, soft and hard deletes and in-place updates.

``account_changes`` is a full-state change log keyed by ``account_id`` and ordered by
``lsn`` alone; rows may arrive late or twice, and ``op = 'd'`` marks a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import utc_instant
from lakeshore.operators import changes
from lakeshore.operators.relational import join_null_safe
from lakeshore.session import reliable_checkpoint, work_path
from lakeshore.sources.layout import replace_partitions
from lakeshore.sources.storage import store_parquet
from lakeshore.sources.tables import read_table

KEY, SEQ, TIME = "account_id", "lsn", "changed_at"
STATE_COLS = ["owner_name", "currency", "balance", "tier"]
ACCOUNT_COLS = [KEY, *STATE_COLS, SEQ, TIME]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_changes")


# DuckDB: latest distinct change per account up to a time bound.
def _latest_sql(bound: str = "") -> str:
    where = f"WHERE changed_at <= TIMESTAMPTZ '{bound}'" if bound else ""
    return f"""
SELECT * FROM (SELECT DISTINCT * FROM account_changes {where})
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
"""


def accounts_current(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Live accounts from the feed, written as a table: each account's highest-lsn change
    unless it is a delete."""
    live = changes.snapshot(_log(spark, data_dir), KEY, SEQ).select(*ACCOUNT_COLS)
    return store_parquet(live, out_dir or work_path(spark, "accounts_current"))


ACCOUNTS_CURRENT_SQL = f"""
SELECT account_id, owner_name, currency, balance, tier, lsn, changed_at
FROM ({_latest_sql()}) WHERE op <> 'd'
"""


def accounts_as_of(spark: SparkSession, data_dir: str,
                   at: str = "2021-01-01 00:00:00") -> DataFrame:
    """Live accounts as they were at instant ``at`` (UTC)."""
    return (changes.snapshot(_log(spark, data_dir), KEY, SEQ, "op", TIME, utc_instant(at))
            .select(*ACCOUNT_COLS))


ACCOUNTS_AS_OF_SQL = f"""
SELECT account_id, owner_name, currency, balance, tier, lsn, changed_at
FROM ({_latest_sql('2021-01-01 00:00:00+00')}) WHERE op <> 'd'
"""


def account_changes_since(spark: SparkSession, data_dir: str,
                          after: str = "2021-06-01 00:00:00",
                          until: str = "2021-07-01 00:00:00") -> DataFrame:
    """Latest change of each account touched in ``(after, until]``, deletes included."""
    log = _log(spark, data_dir)
    return (changes.changes_since(log, KEY, SEQ, TIME, utc_instant(after), utc_instant(until))
            .select(*log.columns))


ACCOUNT_CHANGES_SINCE_SQL = """
SELECT account_id, lsn, op, changed_at, owner_name, currency, balance, tier FROM (
  SELECT DISTINCT * FROM account_changes
  WHERE changed_at > TIMESTAMPTZ '2021-06-01 00:00:00+00'
    AND changed_at <= TIMESTAMPTZ '2021-07-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
"""


def accounts_diff(spark: SparkSession, data_dir: str, old_at: str = "2021-01-01 00:00:00",
                  new_at: str = "2021-07-01 00:00:00") -> DataFrame:
    """Inserts, updates and deletes between the snapshots at ``old_at`` and ``new_at``."""
    log = _log(spark, data_dir)
    old = changes.snapshot(log, KEY, SEQ, "op", TIME, utc_instant(old_at))
    new = changes.snapshot(log, KEY, SEQ, "op", TIME, utc_instant(new_at))
    return changes.snapshot_diff(old, new, KEY, STATE_COLS)


ACCOUNTS_DIFF_SQL = f"""
WITH o AS (SELECT * FROM ({_latest_sql('2021-01-01 00:00:00+00')}) WHERE op <> 'd'),
     n AS (SELECT * FROM ({_latest_sql('2021-07-01 00:00:00+00')}) WHERE op <> 'd')
SELECT coalesce(o.account_id, n.account_id) AS account_id,
  CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete'
       ELSE 'update' END AS change,
  o.owner_name AS old_owner_name, n.owner_name AS new_owner_name,
  o.currency AS old_currency, n.currency AS new_currency,
  o.balance AS old_balance, n.balance AS new_balance, o.tier AS old_tier, n.tier AS new_tier
FROM o FULL JOIN n ON o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL
   OR o.owner_name IS DISTINCT FROM n.owner_name OR o.currency IS DISTINCT FROM n.currency
   OR o.balance IS DISTINCT FROM n.balance OR o.tier IS DISTINCT FROM n.tier
"""


def expire_account_history(spark: SparkSession, data_dir: str,
                           horizon: str = "2021-01-01 00:00:00") -> DataFrame:
    """Change rows still needed by every snapshot at or after ``horizon``."""
    return changes.expire_history(_log(spark, data_dir), KEY, SEQ, TIME, utc_instant(horizon))


EXPIRE_ACCOUNT_HISTORY_SQL = f"""
SELECT DISTINCT * FROM account_changes WHERE changed_at > TIMESTAMPTZ '2021-01-01 00:00:00+00'
UNION ALL
SELECT * FROM ({_latest_sql('2021-01-01 00:00:00+00')}) WHERE op <> 'd'
"""


def accounts_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01 00:00:00",
                    out_dir: str | None = None) -> DataFrame:
    """Merge the changes after ``cutoff`` into the account table as of ``cutoff``.

    The target is stored first; the merged table is written as a new version (a new
    folder), never over the one being read.
    """
    base = out_dir or work_path(spark, "accounts_upsert")
    log = _log(spark, data_dir)
    at = utc_instant(cutoff)
    target = store_parquet(
        changes.snapshot(log, KEY, SEQ, "op", TIME, at).select(*ACCOUNT_COLS), f"{base}/v1")
    updates = log.where(F.col(TIME) > at)
    merged = changes.upsert(target, updates, KEY, SEQ)
    return store_parquet(merged, f"{base}/v2")


ACCOUNTS_UPSERT_SQL = ACCOUNTS_CURRENT_SQL


def accounts_upsert_by_currency(spark: SparkSession, data_dir: str,
                                cutoff: str = "2021-01-01 00:00:00",
                                out_dir: str | None = None) -> DataFrame:
    """Upsert later changes into a currency-partitioned account table, two ways.

    ``global`` keys are unique across partitions: an account that changes currency moves
    to its new partition. ``local`` keys are unique only within a partition: a change
    replaces the row of its own currency, and a currency change leaves the old row where
    it was; a delete (which carries no currency) removes the key from every partition.
    Only the partitions an update touches are rewritten, and one that loses its last account
    ends up empty; their new content is staged in its own folder first, so the table is never read and
    overwritten by the same job. Returns both final tables with a ``key_scope`` column.
    """
    base = out_dir or work_path(spark, "accounts_by_currency")
    log = _log(spark, data_dir)
    at = utc_instant(cutoff)
    initial = reliable_checkpoint(
        changes.snapshot(log, KEY, SEQ, "op", TIME, at).select(*ACCOUNT_COLS))
    later = log.where(F.col(TIME) > at)
    updates = reliable_checkpoint(changes.latest_changes(later, KEY, SEQ))
    # Within a currency the latest change since the account's last delete counts.
    last_delete = later.where(F.col("op") == "d").groupBy(KEY).agg(F.max(SEQ).alias("_deleted"))
    own = F.struct(SEQ, *[c for c in ACCOUNT_COLS if c not in (KEY, SEQ, "currency")])
    local_updates = reliable_checkpoint(
        later.where(F.col("op") != "d").join(last_delete, KEY, "left")
        .where(F.col("_deleted").isNull() | (F.col(SEQ) > F.col("_deleted")))
        .groupBy(KEY, "currency").agg(F.max(own).alias("_row"))
        .select(KEY, "currency", "_row.*"))

    def same_currency(df: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """Semi or anti join on currency, in which NULL equals NULL."""
        others = others.select(F.col("currency").alias("_currency"))
        return df.join(others, F.col("currency").eqNullSafe(F.col("_currency")), how)

    out = []
    for scope in ("global", "local"):
        table = f"{base}/{scope}"
        initial.write.partitionBy("currency").parquet(table)
        current = spark.read.parquet(table)
        if scope == "global":
            touched_keys = updates.select(KEY)
            kept = current.join(touched_keys, KEY, "left_anti")
            new_rows = updates.where(F.col("op") != "d").select(*current.columns)
            moved_from = current.join(touched_keys, KEY, "left_semi").select("currency")
        else:
            deleted = last_delete.select(KEY)
            replaced = local_updates.select(F.col(KEY).alias("_key"), F.col("currency").alias("_currency"))
            kept = (current.join(deleted, KEY, "left_anti").join(
                replaced, (F.col(KEY) == F.col("_key"))
                & F.col("currency").eqNullSafe(F.col("_currency")), "left_anti"))
            new_rows = local_updates.select(*current.columns)
            moved_from = current.join(deleted, KEY, "left_semi").select("currency")
        touched = store_parquet(new_rows.select("currency").unionByName(moved_from).distinct(),
                                f"{base}/{scope}_touched")
        rewritten = same_currency(kept, touched, "left_semi").unionByName(new_rows)
        staged = store_parquet(rewritten, f"{base}/{scope}_staged", ["currency"])
        # One value per currency, as many as the table has folders.
        replace_partitions(staged, table, "currency", [r.currency for r in touched.collect()])
        out.append(spark.read.parquet(table).select(F.lit(scope).alias("key_scope"), *ACCOUNT_COLS))
    return out[0].unionByName(out[1])


def accounts_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account ever seen; deleted ones keep the key with all values NULL."""
    latest = changes.latest_changes(_log(spark, data_dir), KEY, SEQ)
    state = latest.select(KEY, *STATE_COLS, (F.col("op") == "d").alias("is_deleted"))
    return changes.soft_delete(state, KEY, "is_deleted")


ACCOUNTS_SOFT_DELETE_SQL = f"""
SELECT account_id,
  CASE WHEN op = 'd' THEN NULL ELSE owner_name END AS owner_name,
  CASE WHEN op = 'd' THEN NULL ELSE currency END AS currency,
  CASE WHEN op = 'd' THEN NULL ELSE balance END AS balance,
  CASE WHEN op = 'd' THEN NULL ELSE tier END AS tier,
  op = 'd' AS deleted
FROM ({_latest_sql()})
"""


def accounts_update_where(spark: SparkSession, data_dir: str, fee: str = "25.00") -> DataFrame:
    """``UPDATE accounts SET balance = balance - fee WHERE balance < 0`` over live accounts,
    flagging the charged rows."""
    live = changes.snapshot(_log(spark, data_dir), KEY, SEQ).select(KEY, *STATE_COLS)
    charged = changes.update_where(
        live, F.col("balance") < 0,
        {"balance": (F.col("balance") - F.lit(fee).cast("decimal(18,2)")).cast("decimal(18,2)")},
        flag="charged")
    return charged.select(KEY, *STATE_COLS, "charged")


ACCOUNTS_UPDATE_WHERE_SQL = f"""
SELECT account_id, owner_name, currency,
  CAST(CASE WHEN balance < 0 THEN balance - 25.00 ELSE balance END AS DECIMAL(18,2)) AS balance,
  tier, coalesce(balance < 0, false) AS charged
FROM ({_latest_sql()}) WHERE op <> 'd'
"""


def account_history_lookup(spark: SparkSession, data_dir: str, account_id: int = 1) -> DataFrame:
    """Every change row of one account; the key filter is pushed into the Parquet scan."""
    return _log(spark, data_dir).where(F.col(KEY) == F.lit(account_id).cast("bigint"))


ACCOUNT_HISTORY_LOOKUP_SQL = "SELECT * FROM account_changes WHERE account_id = 1"


def account_changes_schema_merge(spark: SparkSession, data_dir: str,
                                 split_at: str = "2021-04-01 00:00:00",
                                 out_dir: str | None = None) -> DataFrame:
    """Read change batches written under an old schema (no ``tier``) and a new one as a
    single table; columns match by name and the missing ``tier`` reads as NULL."""
    base = out_dir or work_path(spark, "account_batches")
    log = _log(spark, data_dir)
    at = utc_instant(split_at)
    log.where(F.col(TIME) < at).drop("tier").write.parquet(f"{base}/old")
    log.where(~(F.col(TIME) < at)).write.parquet(f"{base}/new")
    merged = spark.read.option("mergeSchema", "true").parquet(f"{base}/old", f"{base}/new")
    return merged.select(*log.columns)


ACCOUNT_CHANGES_SCHEMA_MERGE_SQL = "SELECT * FROM account_changes"


def anchor_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Anchor-model the accounts and reassemble the current view from the model.

    Stored tables: the anchor (surrogate key only, with its first load time); one
    historised attribute table per attribute (owner name, balance, deleted flag) holding
    a row only when the value changes; a knot of currency codes and one of tiers (small
    shared value sets with their own keys); and ties from account to each knot. The
    natural key is itself an attribute. The result is the reassembled latest state of
    every live account, which equals the current snapshot of the feed.
    """
    from lakeshore.operators.modelling import anchor_tables, reassemble_latest

    base = out_dir or work_path(spark, "account_anchor")
    log = _log(spark, data_dir).distinct()
    tables = anchor_tables(
        log, natural_key=KEY, seq=SEQ, time_col=TIME,
        attributes={"owner_name": "owner_name", "balance": "balance",
                    "deleted": (F.col("op") == "d")},
        knots={"currency": "currency", "tier": "tier"}, anchor_name="account")
    stored = {name: store_parquet(df, f"{base}/{name}") for name, df in tables.items()}
    view = reassemble_latest(stored, anchor_name="account",
                             attributes=["natural_key", "owner_name", "balance", "deleted"],
                             knots=["currency", "tier"])
    return (view.where(~F.col("deleted"))
            .select(F.col("natural_key").cast("bigint").alias(KEY), "owner_name", "currency",
                    "balance", "tier"))


ANCHOR_MODEL_SQL = """
SELECT account_id, owner_name, currency, balance, tier FROM (
  SELECT * FROM (SELECT DISTINCT * FROM account_changes)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1) WHERE op <> 'd'
"""


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly-changing (type 2) history of every account from its change feed.

    Changes are taken in lsn order; a change opens a new version only when it alters the
    owner, currency, balance, tier or deleted state (NULL equal to NULL). Each version
    holds from its ``valid_from`` until the next version's (``valid_to`` NULL for the
    current one). Windows run per account, whose history is bounded.
    """
    log = _log(spark, data_dir).distinct()
    w = Window.partitionBy(KEY).orderBy(SEQ)
    state = F.struct(*STATE_COLS, (F.col("op") == "d").alias("deleted"))
    versions = (log.withColumn("_state", state)
                .withColumn("_keep", ~F.lag("_state").over(w).eqNullSafe(F.col("_state")))
                .where("_keep"))
    return versions.select(
        KEY, SEQ, F.col(TIME).alias("valid_from"), F.lead(TIME).over(w).alias("valid_to"),
        *STATE_COLS, F.col("_state.deleted").alias("deleted"))


ACCOUNT_BALANCE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_changes),
s AS (SELECT *, lag(owner_name) OVER w AS p_owner, lag(currency) OVER w AS p_cur,
             lag(balance) OVER w AS p_bal, lag(tier) OVER w AS p_tier, lag(op = 'd') OVER w AS p_del,
             row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY account_id ORDER BY lsn)),
k AS (SELECT * FROM s WHERE rn = 1 OR p_owner IS DISTINCT FROM owner_name OR p_cur IS DISTINCT FROM currency
        OR p_bal IS DISTINCT FROM balance OR p_tier IS DISTINCT FROM tier OR p_del IS DISTINCT FROM (op = 'd'))
SELECT account_id, lsn, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY account_id ORDER BY lsn) AS valid_to,
       owner_name, currency, balance, tier, op = 'd' AS deleted
FROM k
"""


def segment_balance_change(spark: SparkSession, data_dir: str, before: str = "2021-01-01 00:00:00",
                           after: str = "2022-01-01 00:00:00") -> DataFrame:
    """Accounts and balances per currency and tier at two moments (UTC), side by side.

    An unknown currency or tier is a segment of its own, so the two sides are joined with NULL
    equal to NULL; ``plain_match`` tells where an ordinary comparison would have paired them.
    """
    segment = ["currency", "tier"]

    def at(moment: str, name: str) -> DataFrame:
        live = changes.snapshot(_log(spark, data_dir), KEY, SEQ, "op", TIME, utc_instant(moment))
        return live.groupBy(*segment).agg(F.count(F.lit(1)).alias(f"accounts_{name}"),
                                          F.sum("balance").alias(f"balance_{name}"))

    both = join_null_safe(at(before, "before"), at(after, "after"), segment, "full")
    plain = (F.col("accounts_before") > 0) & (F.col("accounts_after") > 0) & F.col("currency").isNotNull() \
        & F.col("tier").isNotNull()
    counts = [F.coalesce(f"accounts_{n}", F.lit(0)).cast("bigint").alias(f"accounts_{n}") for n in ("before", "after")]
    sums = [F.coalesce(f"balance_{n}", F.lit(0)).cast("decimal(28,2)").alias(f"balance_{n}") for n in ("before", "after")]
    return both.select(*segment, *counts, *sums, F.coalesce(plain, F.lit(False)).alias("plain_match"))


SEGMENT_BALANCE_CHANGE_SQL = f"""
WITH b AS (SELECT currency, tier, count(*) AS n, sum(balance) AS total
           FROM ({_latest_sql('2021-01-01 00:00:00+00')}) WHERE op <> 'd' GROUP BY ALL),
a AS (SELECT currency, tier, count(*) AS n, sum(balance) AS total
      FROM ({_latest_sql('2022-01-01 00:00:00+00')}) WHERE op <> 'd' GROUP BY ALL),
s AS (SELECT currency, tier FROM b UNION SELECT currency, tier FROM a)
SELECT s.currency, s.tier, coalesce(b.n, 0) AS accounts_before, coalesce(a.n, 0) AS accounts_after,
       CAST(coalesce(b.total, 0) AS DECIMAL(28,2)) AS balance_before,
       CAST(coalesce(a.total, 0) AS DECIMAL(28,2)) AS balance_after,
       coalesce(b.n > 0 AND a.n > 0 AND s.currency IS NOT NULL AND s.tier IS NOT NULL, false) AS plain_match
FROM s LEFT JOIN b ON s.currency IS NOT DISTINCT FROM b.currency AND s.tier IS NOT DISTINCT FROM b.tier
LEFT JOIN a ON s.currency IS NOT DISTINCT FROM a.currency AND s.tier IS NOT DISTINCT FROM a.tier
"""


def accounts_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts to share outside the bank: of each part of the owner's name only the
    first letter is left, and whether the name was written in capitals."""
    owner = F.col("owner_name")
    parts = F.filter(F.split(owner, " "), lambda p: p != "")
    masked = F.array_join(F.transform(parts, lambda p: F.concat(
        F.substring(p, 1, 1), F.repeat(F.lit("*"), F.char_length(p) - 1))), " ")
    return changes.snapshot(_log(spark, data_dir), KEY, SEQ).select(
        KEY, masked.alias("owner_masked"),
        ((owner == F.upper(owner)) & (owner != F.lower(owner))).alias("all_caps"), "currency", "balance")


ACCOUNTS_MASKED_SQL = f"""
SELECT account_id,
       array_to_string(list_transform(list_filter(string_split(owner_name, ' '), lambda p: p <> ''),
                                      lambda p: p[1] || repeat('*', length(p) - 1)), ' ') AS owner_masked,
       owner_name = upper(owner_name) AND owner_name <> lower(owner_name) AS all_caps, currency, balance
FROM ({_latest_sql()}) WHERE op <> 'd'
"""
