"""Member marketing jobs: audiences, suppression, scoring, identity,
engagement behaviour, profile merges and governance of member data.

Inputs: ``member_profile`` (daily snapshots), ``member_activity``
(engagement events, some redelivered, tokens in mixed case and padding),
``member_scores`` and ``score_bands``.  Tokens are compared after trimming
and upper-casing unless a job says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codec import decode_public_code, encode_public_code
from ledgerlake.functions.columns import date_lit, norm_token, ts_lit, utc_date, utc_day_range, whole_token
from ledgerlake.operators import merge as mg
from ledgerlake.operators.dedupe import pick_per_key
from ledgerlake.operators.joins import asof_best
from ledgerlake.operators.quality import CheckFailed, rule_counts
from ledgerlake.operators.sampling import hash_sample, random_sample
from ledgerlake.operators.sequences import adjacent_pairs, day_islands
from ledgerlake.session import work_dir
from ledgerlake.sinks.files import SnapshotPublisher, overwrite_partitions, write_partitioned
from ledgerlake.sinks.versioned import VersionedTable, delete_own, list_dirs
from ledgerlake.sources.tables import read_table

PROFILE_COLS = ["member_token", "snapshot_date", "customer_id", "is_test_account", "is_email_purged",
                "is_do_not_sell", "removal_reason_code", "created_ts", "last_access_ts", "state_code",
                "segment_codes", "alias_ids"]


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """Member snapshots, one row per (member, day)."""
    return read_table(spark, base, "member_profile").dropDuplicates(["member_token", "snapshot_date"])


def snapshot(spark: SparkSession, base: str, day: str) -> DataFrame:
    return profiles(spark, base).where(F.col("snapshot_date") == date_lit(day))


def activity(spark: SparkSession, base: str) -> DataFrame:
    """Engagement events with a normalised token ``tok`` and lower-case
    ``etype``; every delivery kept."""
    a = read_table(spark, base, "member_activity")
    return a.withColumn("tok", norm_token("member_token")).withColumn("etype", F.lower(F.trim("event_type")))


def first_deliveries(a: DataFrame) -> DataFrame:
    """One row per event: the earliest delivery (exact copies are one)."""
    order = ["ingest_ts"] + [c for c in a.columns if c not in ("event_id", "ingest_ts")]
    return pick_per_key(a, ["event_id"], order, latest=False)


def dedupe_member_activity(spark: SparkSession, base: str) -> DataFrame:
    """Collapse redelivered events to their first delivery."""
    return first_deliveries(read_table(spark, base, "member_activity"))


# ---------------------------------------------------------------- gates


def check_snapshot_fresh(spark: SparkSession, base: str, expected: str = "2026-10-01") -> DataFrame:
    """Freshness gate for the daily build: non-empty, holds the expected day,
    and the expected day is the latest."""
    p = read_table(spark, base, "member_profile")
    a = p.agg(F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("snapshot_date") == date_lit(expected)).alias("d"),
              F.max("snapshot_date").alias("m"))
    latest_ok = F.when(F.col("m") == date_lit(expected), 1).otherwise(0)
    rows = F.array(
        F.struct(F.lit("not_empty").alias("check"), F.col("n").alias("observed")),
        F.struct(F.lit("has_expected_day").alias("check"), F.col("d").alias("observed")),
        F.struct(F.lit("latest_day_is_expected").alias("check"), latest_ok.cast("bigint").alias("observed")))
    out = a.select(F.inline(rows)).withColumn("expected", F.lit(1).cast("bigint"))
    failed = F.when(F.col("check") == "latest_day_is_expected", F.col("observed") != 1).otherwise(F.col("observed") < 1)
    return out.select("check", F.col("observed").cast("bigint"), "expected", failed.alias("failed"))


def require_fresh(spark: SparkSession, base: str, expected: str) -> None:
    bad = check_snapshot_fresh(spark, base, expected).where("failed").select("check").collect()
    if bad:
        raise CheckFailed("snapshot not fresh: " + ", ".join(r["check"] for r in bad))


# ------------------------------------------------------------- audiences

OPT_IN_KINDS = ["newopt", "reopt", "firstopt", "reactopt"]


def build_audience(spark: SparkSession, base: str, as_of: str = "2026-10-01", click_days: int = 60,
                   optin_days: int = 30) -> DataFrame:
    """Daily mailing audience: recent clickers and opt-ins who are real,
    unpurged members with known dates, flagged from yesterday's segments."""
    require_fresh(spark, base, as_of)
    day = date_lit(as_of)
    a = activity(spark, base).where(F.col("tok").isNotNull() & (F.col("sub_code") == "main"))
    clicks = a.where((F.col("etype") == "click") & F.col("event_date").between(F.date_sub(day, click_days), day))
    optins = a.where((F.col("etype") == "sub") & F.col("event_status").isin(OPT_IN_KINDS)
                     & F.col("event_date").between(F.date_sub(day, optin_days), day))
    drivers = clicks.select("tok").union(optins.select("tok")).distinct()
    prof = snapshot(spark, base, as_of).where(
        (F.col("is_test_account") == 0) & (F.col("is_email_purged") == 0)
        & F.col("last_access_ts").isNotNull() & F.col("created_ts").isNotNull())
    yesterday = profiles(spark, base).where(F.col("snapshot_date") == F.date_sub(day, 1)).select(
        F.col("member_token").alias("tok"), whole_token("segment_codes", "vcust").alias("__v"))
    out = drivers.join(prof, drivers["tok"] == prof["member_token"]).join(yesterday, "tok", "left")
    out = out.select("member_token", "last_access_ts", "created_ts",
                     F.when(F.coalesce("__v", F.lit(False)), 1).otherwise(0).alias("vcust_ind"))
    table = VersionedTable(spark, work_dir(spark, "build_audience"))
    table.commit(out)
    return table.current()


REMOVAL_CODES = ["00", "05", "10", "24", "25", "30", "35", "40", "47"]


def suppression_set(spark: SparkSession, base: str, day: str, start: str) -> DataFrame:
    snap = snapshot(spark, base, day).where(F.col("is_test_account") == 0)
    blockers = activity(spark, base).where(
        (F.col("etype") == "unsublock") & F.col("event_date").between(date_lit(start), date_lit(day))
    ).select(F.col("tok").alias("member_token")).distinct().withColumn("__blk", F.lit(True))
    j = snap.join(blockers, "member_token", "left")
    coded = F.col("removal_reason_code").isin(REMOVAL_CODES) & (F.col("last_access_ts") >= ts_lit(start + "T00:00:00Z"))
    return j.where(F.coalesce(coded, F.lit(False)) | F.col("__blk").isNotNull()).select(
        "member_token", "last_access_ts", utc_date("created_ts").alias("created_date"),
        "is_email_purged", "is_do_not_sell")


def suppression_list(spark: SparkSession, base: str, base_day: str = "2026-09-30",
                     base_start: str = "2021-09-30", day: str = "2026-10-01",
                     daily_start: str = "2026-09-28") -> DataFrame:
    """Do-not-contact list: a five-year base written once, then the daily
    three-day look-back set upserted into it."""
    table = VersionedTable(spark, work_dir(spark, "suppression_list"))
    table.commit(suppression_set(spark, base, base_day, base_start))
    daily = suppression_set(spark, base, day, daily_start)
    table.commit(mg.upsert(table.current(), daily, ["member_token"]))
    return table.current()


def alias_index(spark: SparkSession, base: str) -> DataFrame:
    """(alias, member_token) for every alias id in any snapshot."""
    return profiles(spark, base).select(F.explode("alias_ids").alias("alias"), "member_token").distinct()


def resolve_ids(ids: DataFrame, id_col: str, spark: SparkSession, base: str) -> DataFrame:
    """Members an app id resolves to: every member listing it as an alias,
    and the member whose token equals it."""
    via_alias = ids.join(alias_index(spark, base), ids[id_col] == F.col("alias")).drop("alias")
    tokens = profiles(spark, base).select(F.col("member_token").alias("__t")).distinct()
    direct = ids.join(tokens, ids[id_col] == F.col("__t")).withColumnRenamed("__t", "member_token")
    return via_alias.unionByName(direct)


def newly_engaged_members(spark: SparkSession, base: str, start: str = "2026-09-24",
                          end: str = "2026-09-30") -> DataFrame:
    """Members engaged in the week by email or app who are not yet in the
    engaged base."""
    lo, hi = date_lit(start), date_lit(end)
    a = activity(spark, base)
    email = a.where(F.col("etype").isin("open", "click", "login") & F.col("event_date").between(lo, hi)) \
             .select(F.trim("member_token").alias("id"))
    inst = read_table(spark, base, "app_installs").where(utc_day_range("event_ts", lo, F.date_add(hi, 1))) \
        .select(F.trim("customer_user_id").alias("cuid")).where(F.col("cuid").isNotNull() & (F.col("cuid") != "")).distinct()
    via_alias = inst.join(alias_index(spark, base), inst["cuid"] == F.col("alias")).select(F.col("member_token").alias("id"))
    unresolved = inst.join(alias_index(spark, base), inst["cuid"] == F.col("alias"), "left_anti")
    tokens = profiles(spark, base).select(F.col("member_token").alias("__t")).distinct()
    direct = unresolved.join(tokens, unresolved["cuid"] == F.col("__t")).select(F.col("cuid").alias("id"))
    ids = email.union(via_alias).union(direct).select(F.lower("id").alias("member_id")) \
        .where(F.col("member_id").isNotNull() & (F.col("member_id") != "")).distinct()
    engaged = a.where(F.col("event_date") < lo).select(F.lower(F.trim("member_token")).alias("member_id")) \
        .where(F.col("member_id").isNotNull()).distinct()
    return ids.join(engaged, "member_id", "left_anti")


def expand_linked_accounts(spark: SparkSession, base: str, start: str = "2026-09-24", end: str = "2026-09-30",
                           day: str = "2026-10-01", seg_from: str = "2026-09-29") -> DataFrame:
    """Recent buyers expanded to every sibling member of their customer,
    kept when the sibling held a segment during the span."""
    seeds = activity(spark, base).where((F.col("etype") == "purchase") &
                                        F.col("event_date").between(date_lit(start), date_lit(end))) \
        .select(F.col("tok").alias("seed_token")).where(F.col("seed_token").isNotNull()).distinct()
    snap = snapshot(spark, base, day).where(F.col("customer_id").isNotNull() & (F.col("customer_id") != -1)) \
        .select("member_token", "customer_id")
    seed_cust = seeds.join(snap, seeds["seed_token"] == snap["member_token"]).select("seed_token", "customer_id")
    siblings = seed_cust.join(snap, "customer_id")
    seg = profiles(spark, base).where(F.col("snapshot_date").between(date_lit(seg_from), date_lit(day))
                                      & F.col("segment_codes").isNotNull() & (F.trim("segment_codes") != "")) \
        .select("member_token").distinct()
    return siblings.join(seg, "member_token", "left_semi").select("seed_token", "member_token", "customer_id").distinct()


# ---------------------------------------------------------------- scoring


def opt_in_events(spark: SparkSession, base: str) -> DataFrame:
    subs = first_deliveries(activity(spark, base).where(F.col("etype") == "sub"))
    return subs.select("event_id", F.col("tok").alias("member_token"), "event_ts", "ingest_ts")


def score_events(events: DataFrame, scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Best effective score per event (priority, then recency, then id) and
    the band valid for its type, time and value; unscored events kept."""
    s = scores.select("member_token", "effective_ts", "priority", "score_id", "score_type_id", "score")
    best = asof_best(events, s, ["member_token"], "event_ts", "effective_ts",
                     ["priority", "effective_ts", "score_id"], ["score_type_id", "score"], "best")
    b = best.select(*events.columns, F.col("best.score_id").alias("score_id"),
                    F.col("best.score_type_id").alias("score_type_id"), F.col("best.score").alias("score"))
    band_rows = bands.select("score_type_id", "valid_from", "valid_to", "score_min", "score_max", "band_code")
    cond = ((b["score_type_id"] == band_rows["score_type_id"]) & (band_rows["valid_from"] <= b["event_ts"])
            & (band_rows["valid_to"].isNull() | (b["event_ts"] < band_rows["valid_to"]))
            & (b["score"] >= band_rows["score_min"]) & (b["score"] <= band_rows["score_max"]))
    j = b.join(band_rows, cond, "left")
    return j.select(*events.columns, "score_id", b["score_type_id"], "score", "band_code",
                    F.when(F.col("score_id").isNotNull(), 1).otherwise(0).alias("score_status"))


def score_events_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Score each opt-in event with the best model score effective at its
    time and the score group valid then."""
    ev = opt_in_events(spark, base).drop("ingest_ts")
    scores = read_table(spark, base, "member_scores")
    bands = read_table(spark, base, "score_bands").dropDuplicates(["score_type_id", "band_code", "valid_from"])
    return score_events(ev, scores, bands).select(
        "event_id", "member_token", "event_ts", "score_id", "score_type_id", "score", "band_code", "score_status")


def update_retry_queue(spark: SparkSession, base: str, first_run: str = "2026-09-15T00:00:00Z",
                       second_run: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Retry queue of events awaiting a score after two scoring runs: the
    run at ``first_run`` queued its unscored events; the latest run drops
    queued events it could score and adds its own newly unscored ones.
    Columns: event_id, member_token, event_ts, queued_at (run that queued it)."""
    ev = opt_in_events(spark, base)
    scores = read_table(spark, base, "member_scores")
    bands = read_table(spark, base, "score_bands").dropDuplicates(["score_type_id", "band_code", "valid_from"])
    t1 = ts_lit(first_run)
    run1 = score_events(ev.where(F.col("ingest_ts") < t1).drop("ingest_ts"),
                        scores.where(F.col("effective_ts") < t1), bands)
    queue = run1.where("score_status = 0").select("event_id", "member_token", "event_ts").withColumn("queued_at", t1)
    run2 = score_events(ev.drop("ingest_ts"), scores, bands)
    scored_now = run2.where("score_status = 1").select("event_id")
    kept = queue.join(scored_now, "event_id", "left_anti")
    new = run2.where("score_status = 0").join(queue.select("event_id"), "event_id", "left_anti") \
        .select("event_id", "member_token", "event_ts").withColumn("queued_at", ts_lit(second_run))
    return kept.unionByName(new)


def incremental_score_driver(spark: SparkSession, base: str, watermark: str = "2026-09-25T00:00:00Z") -> DataFrame:
    """Next scoring batch: opt-in change rows ingested since the watermark
    that the base has not seen, plus every queued retry (base events still
    unscored).  ``source`` says which; the full load is base plus changes."""
    ev = opt_in_events(spark, base)
    mark = ts_lit(watermark)
    base_rows = ev.where(F.col("ingest_ts") < mark)
    changes = ev.where(F.col("ingest_ts") >= mark).join(base_rows.select("event_id"), "event_id", "left_anti") \
        .withColumn("source", F.lit("change"))
    scores = read_table(spark, base, "member_scores").where(F.col("effective_ts") < mark)
    bands = read_table(spark, base, "score_bands").dropDuplicates(["score_type_id", "band_code", "valid_from"])
    scored = score_events(base_rows.drop("ingest_ts"), scores, bands)
    retries = base_rows.join(scored.where("score_status = 0").select("event_id"), "event_id", "left_semi") \
        .withColumn("source", F.lit("retry"))
    return changes.unionByName(retries).select("event_id", "member_token", "event_ts", "ingest_ts", "source")


def score_snapshot(spark: SparkSession, base: str, before: str) -> DataFrame:
    """Latest score per (member, score type) effective before an instant."""
    s = read_table(spark, base, "member_scores").where(F.col("effective_ts") < ts_lit(before))
    s = s.select("member_token", "score_type_id", "score", "effective_ts", "score_id")
    return pick_per_key(s, ["member_token", "score_type_id"], ["effective_ts", "score_id"])


def score_groups_changed(spark: SparkSession, base: str, old_at: str = "2026-09-15T00:00:00Z",
                         new_at: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Members whose set of scores is new or changed, with both arrays."""
    def arrays(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("member_token").agg(
            F.array_sort(F.collect_list(F.struct("score_type_id", "score"))).alias(name))
    old = arrays(score_snapshot(spark, base, old_at), "old_scores")
    new = arrays(score_snapshot(spark, base, new_at), "new_scores")
    j = new.join(old, "member_token", "left")

    def comparable(c: str) -> Column:
        return F.transform(c, lambda x: F.struct(x["score_type_id"], F.coalesce(x["score"], F.lit(0.0)),
                                                 x["score"].isNull()))
    same = comparable("old_scores").eqNullSafe(comparable("new_scores"))
    return j.where(F.col("old_scores").isNull() | ~same).select("member_token", "old_scores", "new_scores")


SCORE_KEYS = ["member_token", "score_type_id"]


def score_merge_changed(spark: SparkSession, base: str, base_at: str = "2026-09-15T00:00:00Z",
                        current_at: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Merge the current score snapshot into the base: insert new keys,
    update rows whose score changed, leave the rest."""
    b = score_snapshot(spark, base, base_at)
    c = score_snapshot(spark, base, current_at)
    table = VersionedTable(spark, work_dir(spark, "score_merge_changed"))
    table.commit(mg.merge_changed(b, c, SCORE_KEYS, ["score"]))
    return table.current().select(*SCORE_KEYS, "score", "effective_ts", "score_id", "action")


def score_history_append(spark: SparkSession, base: str, base_at: str = "2026-09-15T00:00:00Z",
                         current_at: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Type-4 history: base rows, then the change set appended with the
    run date; earlier rows are never rewritten."""
    b = score_snapshot(spark, base, base_at)
    c = score_snapshot(spark, base, current_at)
    path = work_dir(spark, "score_history_append")
    b.withColumn("recorded_on", utc_date(ts_lit(base_at))).write.mode("errorifexists").parquet(path)
    # the change set is read from the snapshots, never from the history being appended to
    mg.append_history(b, c, SCORE_KEYS, ["score"], utc_date(ts_lit(current_at))) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*SCORE_KEYS, "score", "effective_ts", "score_id", "recorded_on")


# ------------------------------------------------------- profile merges


def profile_upsert(spark: SparkSession, base: str, target_day: str = "2026-09-30",
                   source_day: str = "2026-10-01") -> DataFrame:
    """Upsert the newest snapshot into the previous one."""
    return mg.upsert(snapshot(spark, base, target_day), snapshot(spark, base, source_day), ["member_token"]) \
        .select(*PROFILE_COLS)


def profile_conditional_merge(spark: SparkSession, base: str, target_day: str = "2026-09-30",
                              source_day: str = "2026-10-01") -> DataFrame:
    """Ordered merge: delete purged matches, update other matches, insert
    new real accounts."""
    out = mg.merge(snapshot(spark, base, target_day), snapshot(spark, base, source_day), ["member_token"], [
        ("matched_delete", F.col("s.is_email_purged") == 1),
        ("matched_update", None),
        ("insert", F.col("s.is_test_account") == 0)])
    return out.select("member_token", "snapshot_date", "is_test_account", "is_email_purged", "is_do_not_sell",
                      "last_access_ts")


def merge_member_aliases(spark: SparkSession, base: str, target_day: str = "2026-09-29",
                         delta_day: str = "2026-10-01") -> DataFrame:
    """Merge alias lists: new members inserted, unseen aliases appended,
    empty lists change nothing."""
    t = snapshot(spark, base, target_day).select("member_token", "alias_ids")
    d = snapshot(spark, base, delta_day).select("member_token", "alias_ids")
    return mg.merge_nested(t, d, "member_token", "alias_ids")


def update_last_access_from_logins(spark: SparkSession, base: str, day: str = "2026-10-01") -> DataFrame:
    """Move members' last access forward to newer logins; never inserts."""
    t = snapshot(spark, base, day).select("member_token", "last_access_ts")
    logins = activity(spark, base).where((F.col("etype") == "login") & F.col("tok").isNotNull()) \
        .groupBy(F.col("tok").alias("member_token")).agg(F.max("event_ts").alias("latest_login"))
    newer = F.col("s.latest_login").isNotNull() & (F.col("t.last_access_ts").isNull()
                                                  | (F.col("s.latest_login") > F.col("t.last_access_ts")))
    return mg.update_from(t, logins, ["member_token"],
                          {"last_access_ts": F.when(newer, F.col("s.latest_login"))}, flag_col="updated")


def delete_removed_members(spark: SparkSession, base: str, day: str = "2026-10-01",
                           test_day: str = "2026-09-30") -> DataFrame:
    """Delete by predicate (removal code '99') and by key list (yesterday's
    test accounts); an unknown predicate keeps the row."""
    t = snapshot(spark, base, day)
    tests = snapshot(spark, base, test_day).where(F.col("is_test_account") == 1).select("member_token")
    out = mg.delete_rows(t, F.col("removal_reason_code") == "99", tests, ["member_token"])
    return out.select("member_token", "removal_reason_code", "is_test_account")


# ------------------------------------------------------------ behaviour


def _tokens_days(spark: SparkSession, base: str) -> DataFrame:
    return activity(spark, base).where(F.col("tok").isNotNull()).select(
        F.col("tok").alias("member_token"), "event_date")


def activity_streaks(spark: SparkSession, base: str, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` consecutive active days per member."""
    s = day_islands(_tokens_days(spark, base), "member_token", "event_date", min_days)
    return s.select("member_token", F.col("start").alias("streak_start"), F.col("end").alias("streak_end"), "days")


def activity_islands(spark: SparkSession, base: str) -> DataFrame:
    """Every run of consecutive active days, shortest first."""
    s = day_islands(_tokens_days(spark, base), "member_token", "event_date", 1)
    return s.select("member_token", F.col("start").alias("span_start"), F.col("end").alias("span_end"), "days") \
            .orderBy("days", "member_token", "span_start")


def daily_retention(spark: SparkSession, base: str, start: str = "2026-09-01", end: str = "2026-09-30",
                    max_offset: int = 29) -> DataFrame:
    """Login cohorts by first login day with the share active again on each
    later day of the period."""
    lo, hi = date_lit(start), date_lit(end)
    a = activity(spark, base).where(F.col("tok").isNotNull())
    cohorts = a.where((F.col("etype") == "login") & F.col("event_date").between(lo, hi)) \
        .groupBy("tok").agg(F.min("event_date").alias("cohort_date"))
    active = a.select("tok", "event_date").distinct()
    j = cohorts.join(active, "tok").where((F.col("event_date") >= F.col("cohort_date")) & (F.col("event_date") <= hi))
    ret = j.groupBy("cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")) \
        .agg(F.count(F.lit(1)).alias("retained"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_date", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(max_offset), F.datediff(hi, "cohort_date")))).alias("day_offset"))
    out = grid.join(ret, ["cohort_date", "day_offset"], "left")
    return out.select("cohort_date", F.col("day_offset").cast("int"), "cohort_size",
                      F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained")) \
              .withColumn("rate", F.col("retained") / F.col("cohort_size"))


def trending_campaigns(spark: SparkSession, base: str, min_growth: float = 3.0) -> DataFrame:
    """Campaigns whose weekly clicks grew by at least ``min_growth`` (300%)
    over the immediately preceding week."""
    from ledgerlake.functions.columns import week_start_monday
    c = first_deliveries(activity(spark, base).where(F.col("etype") == "click"))
    c = c.withColumn("campaign_key", F.lower(F.trim("campaign_token"))).where(F.col("campaign_key").isNotNull())
    wk = c.groupBy("campaign_key", week_start_monday("event_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("clicks"))
    prev = wk.select("campaign_key", F.date_add("week_start", 7).alias("week_start"), F.col("clicks").alias("prev_clicks"))
    j = wk.join(prev, ["campaign_key", "week_start"])
    j = j.withColumn("growth", (F.col("clicks") - F.col("prev_clicks")) / F.col("prev_clicks"))
    return j.where(F.col("growth") >= min_growth).select("campaign_key", "week_start", "clicks", "prev_clicks", "growth")


def login_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Whole hours logged in per member, pairing each login with an
    immediately following logout."""
    ev = first_deliveries(activity(spark, base).where(F.col("etype").isin("login", "logout")))
    ev = ev.where(F.col("tok").isNotNull()).select(F.col("tok").alias("member_token"), "event_ts", "event_id",
                                                   "etype", utc_date("event_ts").alias("__day"))
    pairs = adjacent_pairs(ev, "member_token", "__day", ["event_ts", "event_id"], ["etype", "event_ts"])
    s = pairs.where((F.col("etype") == "login") & (F.col("next_etype") == "logout"))
    hours = F.floor((F.unix_micros("next_event_ts") - F.unix_micros("event_ts")) / F.lit(3_600_000_000))
    return s.groupBy("member_token").agg(F.count(F.lit(1)).alias("sessions"), F.sum(hours).cast("bigint").alias("total_hours"))


def attribute_purchases(spark: SparkSession, base: str, start: str = "2026-09-24T00:00:00Z",
                        end: str = "2026-10-01T00:00:00Z", days: int = 7) -> DataFrame:
    """Purchases in the window tagged with their campaign, and whether the
    buyer clicked that campaign in the ``days`` before."""
    a = activity(spark, base).withColumn("campaign_key", F.lower(F.trim("campaign_token")))
    p = first_deliveries(a.where((F.col("etype") == "purchase") & (F.col("event_ts") >= ts_lit(start))
                                 & (F.col("event_ts") < ts_lit(end))))
    p = p.select("event_id", F.col("tok").alias("member_token"), "campaign_key", "amount", "event_ts")
    clicks = a.where((F.col("etype") == "click") & F.col("tok").isNotNull() & F.col("campaign_key").isNotNull()) \
        .select(F.col("tok").alias("member_token"), "campaign_key", F.col("event_ts").alias("click_ts"))
    keyed = p.where(F.col("member_token").isNotNull() & F.col("campaign_key").isNotNull())
    best = asof_best(keyed, clicks, ["member_token", "campaign_key"], "event_ts", "click_ts", ["click_ts"], [], "last_click")
    window_start = F.timestamp_micros(F.unix_micros("event_ts") - F.lit(days * 86_400_000_000))
    clicked = best.select("event_id", F.coalesce(F.col("last_click.click_ts") >= window_start, F.lit(False)).alias("clicked"))
    return p.join(clicked, "event_id", "left").select(
        "event_id", "member_token", "campaign_key", "amount", "event_ts",
        F.coalesce("clicked", F.lit(False)).alias("clicked"))


def clicker_buyer_sets(spark: SparkSession, base: str) -> DataFrame:
    """Clickers split into those who also bought (intersection) and those
    who never bought (difference)."""
    a = activity(spark, base).where(F.col("tok").isNotNull())
    c = a.where(F.col("etype") == "click").select(F.col("tok").alias("member_token")).distinct()
    p = a.where(F.col("etype") == "purchase").select(F.col("tok").alias("member_token")).distinct()
    both = c.intersect(p).withColumn("segment", F.lit("both"))
    only = c.subtract(p).withColumn("segment", F.lit("click_only"))
    return both.unionByName(only)


# -------------------------------------------------- samples and parsing


def hash_sample_members(spark: SparkSession, base: str, pct: int = 10) -> DataFrame:
    """Repeatable sample of members by MD5 bucket of the token."""
    t = read_table(spark, base, "member_profile").select("member_token").distinct()
    return hash_sample(t, "member_token", pct)


def sampled_click_estimate(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Daily click counts estimated from a Bernoulli row sample, scaled up."""
    s = random_sample(read_table(spark, base, "member_activity"), fraction, seed)
    clicks = s.where(F.lower(F.trim("event_type")) == "click")
    return clicks.groupBy("event_date").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("estimated_clicks"))


def parse_event_props(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields from the raw JSON props; unparseable payloads give NULLs."""
    a = read_table(spark, base, "member_activity")
    v = F.try_parse_json("props")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return a.select("event_id",
                    F.try_variant_get(v, "$.ua", "string").alias("ua"),
                    F.try_variant_get(v, "$.v", "int").alias("v"),
                    F.when(F.col("props").isNull(), F.lit(None).cast("boolean"))
                     .otherwise(F.coalesce(v.isNotNull() & is_obj, F.lit(False))).alias("props_valid"))


KNOWN_TYPES = ["send", "open", "click", "sub", "unsub", "unsublock", "purchase", "login", "logout"]


def run_activity_checks(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality rules over engagement events, one result row per rule."""
    from pyspark.sql import Window
    a = read_table(spark, base, "member_activity")
    a = a.withColumn("__dups", F.count(F.lit(1)).over(Window.partitionBy("event_id")))
    tok = F.col("member_token")
    rules = {
        "token_not_null": tok.isNull(),
        "token_clean": tok.isNotNull() & (tok != F.upper(F.trim(tok))),
        "type_known": ~F.col("event_type").isin(KNOWN_TYPES),
        "ingest_after_event": F.col("ingest_ts") < F.col("event_ts"),
        "date_matches_ts": F.col("event_date") != utc_date("event_ts"),
        "props_json": F.col("props").isNotNull() & F.try_parse_json("props").isNull(),
        "purchase_amount": (F.lower(F.trim("event_type")) == "purchase") & (F.col("amount").isNull() | (F.col("amount") < 0)),
        "event_id_unique": F.col("__dups") > 1,
    }
    return rule_counts(a, rules)


# ------------------------------------------------- layout and lifecycle


def expire_old_activity(spark: SparkSession, base: str, as_of: str = "2026-10-01", days: int = 21) -> DataFrame:
    """Retention: write events partitioned by day, report the expired day
    partitions and drop only those."""
    cutoff = F.date_sub(date_lit(as_of), days)
    a = read_table(spark, base, "member_activity")
    root = work_dir(spark, "expire_old_activity")
    write_partitioned(a, root, ["event_date"])
    table = spark.read.parquet(root)
    report = table.where(F.col("event_date") < cutoff).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest"))
    out_path = root + "_expired_report"
    report.write.parquet(out_path)
    from datetime import date, timedelta
    limit = date.fromisoformat(as_of) - timedelta(days=days)
    for name in [d for d in list_dirs(spark, root) if d.startswith("event_date=")]:
        day = name.removeprefix("event_date=")
        if day != "__HIVE_DEFAULT_PARTITION__" and date.fromisoformat(day) < limit:
            delete_own(spark, f"{root}/{name}")
    return spark.read.parquet(out_path)


def route_late_events(spark: SparkSession, base: str) -> DataFrame:
    """File every row under the day it happened and report the late share
    per arrival day; nothing is dropped."""
    a = read_table(spark, base, "member_activity")
    root = work_dir(spark, "route_late_events")
    write_partitioned(a, root, ["event_date"])
    t = spark.read.parquet(root).withColumn("arrival_date", utc_date("ingest_ts"))
    return t.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_date") < F.col("arrival_date")).alias("late_rows"),
        F.min("event_date").alias("oldest_event_date")).withColumn("late_share", F.col("late_rows") / F.col("rows")) \
        .select("arrival_date", "rows", "late_rows", "late_share", "oldest_event_date")


def merge_nested_scores(spark: SparkSession, base: str, before: str = "2026-09-15T00:00:00Z", end: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Members' nested score lists after the scores since ``before`` were merged in: one entry per score type, the newest."""
    def lists(rows):
        newest = pick_per_key(rows.select("member_token", "score_type_id", "score", "effective_ts", "score_id"), ["member_token", "score_type_id"], ["effective_ts", "score_id"])
        return newest.groupBy("member_token").agg(F.collect_list(F.struct("score_type_id", "score", "effective_ts")).alias("scores"))

    s = read_table(spark, base, "member_scores")
    old, new = F.col("effective_ts") < ts_lit(before), (F.col("effective_ts") >= ts_lit(before)) & (F.col("effective_ts") < ts_lit(end))
    return mg.merge_children(lists(s.where(old)), lists(s.where(new)), "member_token", "scores", "score_type_id")


def member_daily_variables(spark: SparkSession, base: str) -> DataFrame:
    """Variables per member and active day that scoring models read: events and amounts of the day and of seven calendar
    days up to it, and the days since the member was active before.  Stored by day, as models read single days."""
    a = first_deliveries(activity(spark, base).where(F.col("etype").isin("open", "click", "purchase"))).where("tok <> ''")
    kinds = {"opens": "open", "clicks": "click", "purchases": "purchase"}
    amount = F.coalesce(F.sum(F.when(F.col("etype") == "purchase", F.col("amount"))), F.lit(0.0))
    days = a.groupBy(F.col("tok").alias("member_token"), "event_date").agg(
        *[F.count_if(F.col("etype") == kind).alias(f"{name}_1d") for name, kind in kinds.items()], amount.alias("amount_1d"))
    # One row per member and day reaches these windows, however many events a member has.
    by_day = Window.partitionBy("member_token").orderBy(F.unix_date("event_date"))
    week = [F.sum(f"{name}_1d").over(by_day.rangeBetween(-6, 0)).alias(f"{name}_7d") for name in [*kinds, "amount"]]
    out = days.select("*", *week, F.date_diff("event_date", F.lag("event_date").over(by_day)).alias("days_since_previous"))
    path = write_partitioned(out, work_dir(spark, "member_daily_variables"), ["event_date"], ["member_token"])
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def overwrite_recent_partitions(spark: SparkSession, base: str, loaded_before: str = "2026-09-28T00:00:00Z",
                                first_day: str = "2026-09-28", last_day: str = "2026-09-30") -> DataFrame:
    """Reload the last days into the date-partitioned events table,
    replacing only those partitions (rows sorted by token inside)."""
    a = read_table(spark, base, "member_activity")
    root = work_dir(spark, "overwrite_recent_partitions")
    write_partitioned(a.where(F.col("ingest_ts") < ts_lit(loaded_before)), root, ["event_date"], ["member_token"])
    reload = a.where(F.col("event_date").between(date_lit(first_day), date_lit(last_day)))
    overwrite_partitions(reload, root, ["event_date"], ["member_token"])
    return spark.read.parquet(root).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingest_ts").alias("max_ingest"))


def publish_profile_snapshot(spark: SparkSession, base: str, day: str = "2026-10-01",
                             publisher: SnapshotPublisher | None = None) -> DataFrame:
    """Publish the day's member table as a dated copy behind a stable view.

    A job that publishes several days passes one ``publisher``, which then removes copies that it made and that are too old."""
    require_fresh(spark, base, day)
    cols = ["member_token", "snapshot_date", "customer_id", "is_test_account", "is_email_purged",
            "is_do_not_sell", "last_access_ts"]
    rows = read_table(spark, base, "member_profile").where(F.col("snapshot_date") == date_lit(day)).select(*cols)
    publisher = publisher or SnapshotPublisher(spark, work_dir(spark, "publish_profile_snapshot"), "member_profile_current")
    out = publisher.publish(rows.drop("snapshot_date"), day)
    return out.select("member_token", F.lit(day).cast("date").alias("snapshot_date"), *cols[2:])


# ----------------------------------------------------------- governance


def scrub_columns(df: DataFrame, drop: list[str], blank: list[str]) -> DataFrame:
    """Drop columns, and blank others by type: numbers to 0, everything
    else to a typed NULL.  Column order is kept."""
    from pyspark.sql.types import NumericType
    out = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if f.name in blank:
            if isinstance(f.dataType, NumericType):
                out.append(F.lit(0).cast(f.dataType).alias(f.name))
            else:
                out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def scrub_profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Apply a scrub plan to the member table."""
    p = read_table(spark, base, "member_profile")
    return scrub_columns(p, ["alias_ids"], ["customer_id", "state_code", "last_access_ts"])


def mask_member_tokens(spark: SparkSession, base: str, salt: str | None = None) -> DataFrame:
    """Keyed SHA-256 of the normalised token; equal tokens keep equal masks.

    The secret salt comes from the argument or LEDGERLAKE_MASK_SALT; without
    either a random one is drawn, and masks of different runs don't match."""
    salt = salt or os.environ.get("LEDGERLAKE_MASK_SALT") or os.urandom(32).hex()
    a = read_table(spark, base, "member_activity")
    tok = F.upper(F.trim("member_token"))
    masked = F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), tok), 256)
    return a.select("event_id", masked.alias("masked_token"), "event_type", "event_ts")


def encrypt_member_columns(spark: SparkSession, base: str, day: str = "2026-10-01", key: bytes | None = None,
                           aad: str = "member_profile") -> DataFrame:
    """AES-GCM encryption of member tokens with associated data, decrypted
    back to show the round trip."""
    key = key if key is not None else os.urandom(32)
    k = F.lit(bytearray(key))
    p = snapshot(spark, base, day).select("member_token")
    enc = F.aes_encrypt(F.col("member_token"), k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(bytearray()), F.lit(aad))
    e = p.withColumn("cipher_token", enc)
    dec = F.aes_decrypt("cipher_token", k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(aad)).cast("string")
    return e.withColumn("decrypted_token", dec).withColumn(
        "round_trip", F.col("decrypted_token") == F.col("member_token"))


def public_id_codes(spark: SparkSession, base: str) -> DataFrame:
    """Short public codes for customer ids with round-trip and collision audit."""
    ids = read_table(spark, base, "member_profile").where(F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    ok = F.col("customer_id") >= 0
    coded = ids.withColumn("public_code", F.when(ok, encode_public_code(F.col("customer_id"))))
    coded = coded.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")))
    coded = coded.withColumn("round_trip", F.when(ok, decode_public_code(F.col("public_code")) == F.col("customer_id")))
    counts = coded.where(F.col("public_code").isNotNull()).groupBy("public_code").agg(F.count(F.lit(1)).alias("collisions"))
    return coded.join(counts, "public_code", "left").select(
        "customer_id", "public_code", "status", "round_trip",
        F.coalesce("collisions", F.lit(1)).cast("bigint").alias("collisions"))


def interest_fact(spark: SparkSession, base: str, day: str = "2026-10-01") -> DataFrame:
    """One row per customer (else per member) of the day's snapshot:
    demographics, access dates, and distinct sorted arrays of member ids,
    unpurged alias ids, interests (opted-in subscriptions), interests rolled
    up one level to their parent code (the part before '_'), segments, plus
    days since the latest click.  Customer -1 counts as unknown."""
    as_of = date_lit(day)
    p = snapshot(spark, base, day)
    unit = F.when(F.col("customer_id").isNotNull() & (F.col("customer_id") != -1),
                  F.concat(F.lit("C"), F.col("customer_id").cast("string"))).otherwise(
        F.concat(F.lit("M"), F.col("member_token")))
    p = p.withColumn("unit_id", unit)
    a = activity(spark, base).where(F.col("tok").isNotNull() & (F.col("event_date") <= as_of))
    subs = a.where((F.col("etype") == "sub") & F.col("event_status").isin(OPT_IN_KINDS)) \
        .select(F.col("tok").alias("member_token"), F.lower("sub_code").alias("interest")).distinct()
    clicks = a.where(F.col("etype") == "click").groupBy(F.col("tok").alias("member_token")).agg(
        F.max("event_date").alias("last_click"))
    segs = p.select("member_token", F.explode(F.split(F.lower(F.trim("segment_codes")), r"\s+")).alias("segment")) \
        .where(F.col("segment") != "")
    j = p.join(subs, "member_token", "left").join(clicks, "member_token", "left").join(
        segs.groupBy("member_token").agg(F.collect_set("segment").alias("__segs")), "member_token", "left")
    unpurged_alias = F.when(F.col("is_email_purged") == 0, F.col("alias_ids"))
    g = j.groupBy("unit_id").agg(
        F.max(F.when(F.col("customer_id") != -1, F.col("customer_id"))).alias("customer_id"),
        F.array_sort(F.collect_set("member_token")).alias("member_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce(unpurged_alias, F.array().cast("array<string>"))))))
         .alias("alias_ids"),
        F.max("state_code").alias("state_code"), F.min("created_ts").alias("first_created"),
        F.max("last_access_ts").alias("last_access"),
        F.array_sort(F.collect_set("interest")).alias("interests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("__segs", F.array().cast("array<string>"))))))
         .alias("segments"),
        F.max("last_click").alias("last_click"))
    parents = F.transform("interests", lambda x: F.split(x, "_")[0])
    return g.select(
        "unit_id", "customer_id", "member_ids", "alias_ids", "state_code", "first_created", "last_access",
        "interests", F.array_sort(F.array_distinct(F.concat("interests", parents))).alias("unified_interests"),
        "segments", F.datediff(as_of, "last_click").alias("days_since_click"))


def dimension_keys(df: DataFrame, natural: str, key: str) -> DataFrame:
    """Surrogate keys 1..n for the distinct non-NULL values of ``natural``,
    numbered in the order of their SHA-256 so reruns give the same keys;
    returns (natural, <key>, <natural>_hash)."""
    from ledgerlake.operators.ranking import stable_row_ids
    d = df.select(natural).where(F.col(natural).isNotNull()).distinct() \
        .withColumn(f"{natural}_hash", F.sha2(F.col(natural), 256))
    return stable_row_ids(d, [f"{natural}_hash", natural], "__id").withColumn(key, F.col("__id") + 1).drop("__id")


def member_dimension_keys(spark: SparkSession, base: str, day: str = "2026-10-01") -> DataFrame:
    """Flatten each member's alias ids and attach surrogate keys for members
    and aliases plus natural-key hashes; NULL keys stay NULL (a member
    without aliases keeps one row with NULL alias fields)."""
    p = snapshot(spark, base, day).select("member_token", "customer_id", F.explode_outer("alias_ids").alias("alias_id"))
    members_dim = dimension_keys(p, "member_token", "member_key")
    alias_dim = dimension_keys(p, "alias_id", "alias_key")
    return p.join(members_dim, "member_token", "left").join(alias_dim, "alias_id", "left").select(
        "member_token", "member_key", "member_token_hash", "customer_id", "alias_id", "alias_key", "alias_id_hash")


def retired_member_xref(spark: SparkSession, base: str, day: str = "2026-10-01") -> DataFrame:
    """Retired-to-current member ids: within a customer (not NULL, not -1)
    on the day's snapshot, the newest member (latest created_ts, then
    greatest token) is current and its siblings are retired."""
    p = snapshot(spark, base, day).where(F.col("customer_id").isNotNull() & (F.col("customer_id") != -1))
    current = p.groupBy("customer_id").agg(F.max(F.struct("created_ts", "member_token")).alias("__c")) \
        .select("customer_id", F.col("__c.member_token").alias("current_token"))
    return p.join(current, "customer_id").where(F.col("member_token") != F.col("current_token")) \
        .select(F.col("member_token").alias("retired_token"), "current_token")


def remap_member_ids(spark: SparkSession, base: str, day: str = "2026-10-01",
                     default_desc: str = "unbanded") -> DataFrame:
    """Score facts with retired member ids replaced by current ones (the
    original kept), a missing score filled from the member's latest known
    score of that type, and the band description defaulted when the score
    falls in no band.  Columns: score_id, member_token, original_token,
    score_type_id, score, score_filled, effective_ts, band_desc."""
    s = read_table(spark, base, "member_scores")
    xref = retired_member_xref(spark, base, day)
    known = s.where(F.col("score").isNotNull())
    fallback = known.groupBy("member_token", "score_type_id").agg(
        F.max(F.struct("effective_ts", "score_id", "score")).alias("__f")) \
        .select("member_token", "score_type_id", F.col("__f.score").alias("fallback_score"))
    j = s.join(xref, s["member_token"] == xref["retired_token"], "left") \
         .join(fallback, ["member_token", "score_type_id"], "left")
    filled = F.coalesce(F.col("score"), F.col("fallback_score"))
    facts = j.select("score_id", F.coalesce("current_token", "member_token").alias("member_token"),
                     F.col("member_token").alias("original_token"), "score_type_id", filled.alias("score"),
                     (F.col("score").isNull() & F.col("fallback_score").isNotNull()).alias("score_filled"),
                     "effective_ts")
    bands = read_table(spark, base, "score_bands").dropDuplicates(["score_type_id", "band_code", "valid_from"])
    cond = ((facts["score_type_id"] == bands["score_type_id"]) & (bands["valid_from"] <= facts["effective_ts"])
            & (bands["valid_to"].isNull() | (facts["effective_ts"] < bands["valid_to"]))
            & (facts["score"] >= bands["score_min"]) & (facts["score"] <= bands["score_max"]))
    out = facts.join(bands.select("score_type_id", "valid_from", "valid_to", "score_min", "score_max", "band_desc"),
                     cond, "left")
    return out.select("score_id", "member_token", "original_token", facts["score_type_id"], "score", "score_filled",
                      "effective_ts", F.coalesce("band_desc", F.lit(default_desc)).alias("band_desc"))


def pending_loads(spark: SparkSession, base: str, day: str = "2026-09-30", batch_col: str = "sub_code") -> DataFrame:
    """Ready batches with source rows but no target rows for ``day``.

    Each feed (``batch_col``) is a batch.  A batch is ready when it
    delivered any row before the nightly load at the next midnight (UTC).
    Source rows are the batch's events dated ``day``; target rows are those
    of them that had arrived by the load, i.e. what the load could file
    under that day.  Grouped counts and one join, no loop over batches.
    Columns: batch, day, source_rows, target_rows."""
    d = date_lit(day)
    load_at = F.timestamp_seconds((F.unix_date(d).cast("bigint") + 1) * F.lit(86400))
    a = read_table(spark, base, "member_activity")
    ready = a.where(F.col("ingest_ts") < load_at).select(F.col(batch_col).alias("batch")).distinct()
    counts = a.where(F.col("event_date") == d).groupBy(F.col(batch_col).alias("batch")).agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(F.col("ingest_ts") < load_at).alias("target_rows"))
    return ready.join(counts, "batch").where((F.col("source_rows") > 0) & (F.col("target_rows") == 0)) \
        .select("batch", d.alias("day"), "source_rows", "target_rows")
