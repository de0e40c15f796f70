"""Account change feed jobs: applying CDC, history, time travel and checks.

The feed (``account_changes``) has one row per change with ``recordstamp``,
a tie-breaking ``change_seq`` and an I/U/D ``operation_flag``; some rows are
delivered twice.  Every job removes exact repeats first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ts_lit, utc_date
from ledgerlake.operators import history, merge
from ledgerlake.operators.dedupe import deduplicate, pick_per_key
from ledgerlake.operators.quality import raise_on_failure
from ledgerlake.operators.ranking import distribution_ranks, stable_row_ids
from ledgerlake.operators.sequences import adjacent_pairs
from ledgerlake.sinks.versioned import VersionedTable
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table

KEY = ["account_id"]
TS, SEQ, FLAG = "recordstamp", "change_seq", "operation_flag"
TRACKED = ["balance", "status", "account_name", "region_code"]
STATE_COLS = ["account_id", "recordstamp", "change_seq", "operation_flag", "is_deleted",
              "balance", "status", "account_name", "region_code"]
LIVE_COLS = ["account_id", "recordstamp", "change_seq", "balance", "status", "account_name", "region_code"]


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The account change feed without exact repeated deliveries."""
    return read_table(spark, base, "account_changes").distinct()


def initial_target(feed: DataFrame, cutoff: str = "2026-09-16T00:00:00Z") -> DataFrame:
    """Accounts table as loaded before ``cutoff``: latest row per account,
    accounts whose latest row is a delete left out."""
    before = feed.where(F.col(TS) < ts_lit(cutoff))
    latest = pick_per_key(before, KEY, [TS, SEQ])
    return latest.where(F.coalesce(F.col(FLAG), F.lit("")) != "D").select(*STATE_COLS)


def _apply(spark: SparkSession, base: str, strict: bool, cutoff: str, job: str) -> DataFrame:
    feed = change_feed(spark, base)
    table = VersionedTable(spark, work_dir(spark, job))
    table.commit(initial_target(feed, cutoff))
    # the next state is computed from the committed version and written as a
    # new version, never over the files being read
    current = table.current()
    nxt = merge.cdc_apply(current, feed.select(*STATE_COLS), KEY, TS, SEQ, FLAG, strict=strict)
    table.commit(nxt)
    return table.current()


def cdc_apply_accounts(spark: SparkSession, base: str, cutoff: str = "2026-09-16T00:00:00Z") -> DataFrame:
    """Merge the feed into the accounts table after the table's high-water
    mark: latest change per account inserts, updates or deletes it; a
    matched insert is ignored."""
    return _apply(spark, base, False, cutoff, "cdc_apply_accounts")


def cdc_apply_strict(spark: SparkSession, base: str, cutoff: str = "2026-09-16T00:00:00Z") -> DataFrame:
    """Strict merge: only changes strictly newer than the mark; a delete
    needs both the D flag and ``is_deleted``; only I inserts, only U updates."""
    return _apply(spark, base, True, cutoff, "cdc_apply_strict")


def account_state_as_of(spark: SparkSession, base: str, at: str = "2026-09-20T00:00:00Z") -> DataFrame:
    """The accounts table as it stood at instant ``at``."""
    return history.state_as_of(change_feed(spark, base), KEY, TS, SEQ, ts_lit(at), FLAG).select(*LIVE_COLS)


def account_appends_between(spark: SparkSession, base: str, start: str = "2026-09-10T00:00:00Z",
                            end: str = "2026-09-17T00:00:00Z") -> DataFrame:
    """Rows inserted in [start, end), as first written."""
    rows = history.appends_between(change_feed(spark, base), TS, ts_lit(start), ts_lit(end), FLAG)
    return rows.dropDuplicates([SEQ]).select("account_id", "change_seq", "balance", "status", "account_name",
                                             "change_type", "change_time")


def account_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history: one row per account version with its validity."""
    out = history.scd2(change_feed(spark, base), KEY, TS, SEQ, TRACKED, FLAG)
    table = VersionedTable(spark, work_dir(spark, "account_history_scd2"))
    table.commit(out)
    return table.current()


def account_status_scd3(spark: SparkSession, base: str) -> DataFrame:
    """Current and previous status side by side, with the last change time."""
    out = history.scd3(change_feed(spark, base), KEY, TS, SEQ, "status", FLAG)
    return out.select("account_id", F.col("current_value").alias("current_status"),
                      F.col("previous_value").alias("previous_status"),
                      F.col("changed_at").alias("status_changed_at"))


def dedupe_account_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per (account, stamp): the change with the highest sequence."""
    feed = read_table(spark, base, "account_changes")
    return deduplicate(feed, ["account_id", "recordstamp"], ["change_seq desc"])


def changed_account_chunks(spark: SparkSession, base: str, old_at: str = "2026-09-20T00:00:00Z",
                           new_at: str = "2026-10-01T00:00:00Z", size: int = 1000) -> DataFrame:
    """Key-ordered chunks of the accounts table that differ between two
    states, with counts and key ranges per side."""
    feed = change_feed(spark, base)
    cols = ["account_id", "balance", "status", "account_name", "region_code"]
    old = history.state_as_of(feed, KEY, TS, SEQ, ts_lit(old_at), FLAG).select(*cols)
    new = history.state_as_of(feed, KEY, TS, SEQ, ts_lit(new_at), FLAG).select(*cols)
    return history.changed_chunks(old, new, "account_id", size, cols).drop("old_checksum", "new_checksum")


def live_account_count(feed: DataFrame) -> DataFrame:
    latest = pick_per_key(feed, KEY, [TS, SEQ])
    return latest.where(F.coalesce(F.col(FLAG), F.lit("I")) != "D").agg(F.count(F.lit(1)).alias("n"))


def reconcile_live_accounts(spark: SparkSession, base: str, applied: DataFrame | None = None,
                            as_of: str = "2026-10-01T00:00:00Z", raise_on_fail: bool = True) -> DataFrame:
    """Check that the applied table holds as many keys as the feed has live
    accounts.  ``applied`` defaults to the state rebuilt at ``as_of``.
    Raises ``CheckFailed`` when the counts differ (unless
    ``raise_on_fail`` is false)."""
    feed = change_feed(spark, base)
    if applied is None:
        applied = history.state_as_of(feed, KEY, TS, SEQ, ts_lit(as_of), FLAG)
    observed = applied.agg(F.count(F.lit(1)).alias("o"))
    expected = live_account_count(feed)
    j = observed.crossJoin(expected)
    result = j.select(F.lit("live_account_count").alias("check"), F.col("o").cast("bigint").alias("observed"),
                      F.col("n").cast("bigint").alias("expected"), (F.col("o") != F.col("n")).alias("failed"))
    return raise_on_failure(result) if raise_on_fail else result


def check_seq_follows_time(spark: SparkSession, base: str, bucket: int = 100_000) -> DataFrame:
    """Count rows whose stamp is earlier than the previous row's when each
    account's rows are ordered by sequence.  Pairs of consecutive rows come
    from ``adjacent_pairs`` over sequence buckets, so a busy account is split
    across tasks."""
    feed = change_feed(spark, base).withColumn("__b", F.floor(F.col(SEQ) / bucket))
    pairs = adjacent_pairs(feed, "account_id", "__b", [SEQ], [TS])
    v = pairs.agg(F.count_if(F.col(f"next_{TS}") < F.col(TS)).alias("v"))
    return v.select(F.lit("seq_follows_time").alias("check"), F.col("v").cast("bigint").alias("observed"),
                    F.lit(0).cast("bigint").alias("expected"), (F.col("v") > 0).alias("failed"))


def latest_two_balances(spark: SparkSession, base: str) -> DataFrame:
    """Latest and second-latest balance per account as columns."""
    rows = change_feed(spark, base).where(F.col("balance").isNotNull() &
                                          (F.coalesce(F.col(FLAG), F.lit("")) != "D"))
    st = F.struct(TS, SEQ, "balance")
    first = rows.groupBy("account_id").agg(F.max(st).alias("__l"))
    rest = rows.join(first, "account_id").where(F.struct(TS, SEQ) < F.struct(F.col(f"__l.{TS}"), F.col(f"__l.{SEQ}")))
    second = rest.groupBy("account_id").agg(F.max(st).alias("__p"))
    return first.join(second, "account_id", "left").select(
        "account_id", F.col("__l.balance").alias("latest_balance"), F.col(f"__l.{TS}").alias("latest_ts"),
        F.col("__p.balance").alias("previous_balance"), F.col(f"__p.{TS}").alias("previous_ts"))


def repeated_balance_increases(spark: SparkSession, base: str, min_rises: int = 3) -> DataFrame:
    """Accounts whose balance rose at least ``min_rises`` times (not
    necessarily in a row), comparing each kept row with the previous one."""
    rows = change_feed(spark, base).where(F.col("balance").isNotNull()).withColumn("__day", utc_date(TS))
    pairs = adjacent_pairs(rows, "account_id", "__day", [TS, SEQ], ["balance"])
    rises = pairs.groupBy("account_id").agg(F.count_if(F.col("next_balance") > F.col("balance")).alias("rises"))
    return rises.where(F.col("rises") >= min_rises)


def balance_distribution_ranks(spark: SparkSession, base: str, at: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Percent rank, cumulative share and quartile of each live balance."""
    state = history.state_as_of(change_feed(spark, base), KEY, TS, SEQ, ts_lit(at), FLAG)
    live = state.where(F.col("balance").isNotNull()).select("account_id", "balance")
    return distribution_ranks(live, "balance", "account_id", 4).select(
        "account_id", "balance", "pct_rank", "cume_dist", "quartile")


def stable_change_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense zero-based ids for distinct change rows in (account, sequence)
    order, the same however the input is partitioned."""
    rows = change_feed(spark, base)
    return stable_row_ids(rows, ["account_id", "change_seq"], "row_id").select("row_id", "account_id", "change_seq")
