"""Jobs that run day after day on tables which they keep between runs.

Each job has a function for one run and one that catches up a span of runs.  A run reads what the run before it stored,
writes new versions beside it, and does nothing if its day is stored already.  ``root`` names the folder that holds a
job's tables; without it the job starts with empty tables in a folder of its own."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import date_lit, ts_lit, utc_date, utc_day_range
from ledgerlake.operators.dedupe import pick_per_key
from ledgerlake.operators.joins import asof_best
from ledgerlake.operators.merge import merge
from ledgerlake.plans.members import activity, first_deliveries
from ledgerlake.session import work_dir
from ledgerlake.sinks.versioned import DatedTable
from ledgerlake.sources.tables import read_table

ACCOUNT_COLS = ["account_id", "recordstamp", "change_seq", "operation_flag", "balance", "status", "account_name", "region_code"]
LINE_COLS = ["line_id", "project_id", "service", "usage_start_time", "cost", "export_time"]
EVENT_COLS = ["event_id", "member_token", "event_ts"]


def _midnight(day: date):
    return ts_lit(f"{day.isoformat()}T00:00:00Z")


# ------------------------------------------------------------- accounts


def apply_account_file(spark: SparkSession, changes: DataFrame, root: str, day: date) -> None:
    """Merge one day's change file into the accounts table under ``root``.

    Rows older than the table's high-water mark are skipped; the table ``files`` reports how many.  Of the others the
    latest change of each account inserts, replaces or deletes its row."""
    table, files = DatedTable(spark, f"{root}/accounts"), DatedTable(spark, f"{root}/files")
    if files.has(day):
        return
    changes = changes.where(utc_day_range("load_ts", date_lit(day), date_lit(day + timedelta(days=1))))
    before = table.before(day)
    mark = None if before is None else before.agg(F.max("recordstamp")).first()[0]
    old = F.lit(False) if mark is None else F.col("recordstamp") < F.lit(mark)
    if not table.has(day):
        latest = pick_per_key(changes.where(~old).select(*ACCOUNT_COLS), ["account_id"], ["recordstamp", "change_seq"])
        latest = latest.withColumn("applied_date", date_lit(day))
        flag = F.coalesce("s.operation_flag", F.lit("I"))
        before = latest.limit(0) if before is None else before
        table.commit_day(day, merge(before, latest, ["account_id"], [("matched_delete", flag == "D"), ("matched_update", flag == "U"), ("insert", flag != "D")]))
    files.commit_day(day, changes.agg(F.count("*").alias("rows"), F.count_if(old).alias("skipped")).withColumn("load_date", date_lit(day)))


def maintain_accounts_daily(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Accounts table after each day's change file was applied to the table that the day before left."""
    root = root or work_dir(spark, "maintain_accounts_daily")
    changes = read_table(spark, base, "account_changes")
    for (day,) in changes.select(utc_date("load_ts").alias("day")).distinct().orderBy("day").collect():
        apply_account_file(spark, changes, root, day)
    return DatedTable(spark, f"{root}/accounts").current()


# -------------------------------------------------------------- billing


def extract_billing(spark: SparkSession, lines: DataFrame, root: str, day: date, lookback_days: int = 2) -> None:
    """Merge the lines exported since the stored mark, less a look-back for late ones, into the extract under ``root``.

    The new mark is stored once the extract is written.  Without a mark all lines are taken."""
    extract, marks = DatedTable(spark, f"{root}/extract"), DatedTable(spark, f"{root}/marks")
    if marks.has(day):
        return
    stored = marks.current()
    mark = None if stored is None else stored.first().mark
    if not extract.has(day):
        taken = lines.where(F.col("export_time") < _midnight(day)).select(*LINE_COLS)
        if mark is not None:
            taken = taken.where(F.col("export_time") > F.lit(mark - timedelta(days=lookback_days)))
        taken = taken.withColumn("last_run", date_lit(day))
        before = extract.current()
        if before is None:
            before = taken.select("*", F.col("last_run").alias("first_run"), F.lit(0).alias("times_taken")).limit(0)
        both = before.alias("t").join(taken.alias("s"), "line_id", "full_outer")
        new = F.col("s.last_run").isNotNull()
        extract.commit_day(day, both.select(
            "line_id", *[F.when(new, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in [*LINE_COLS[1:], "last_run"]],
            F.coalesce("t.first_run", "s.last_run").alias("first_run"), (F.coalesce("t.times_taken", F.lit(0)) + new.cast("int")).alias("times_taken")))
    latest = extract.current().where(F.col("last_run") == date_lit(day)).agg(F.max("export_time").alias("mark"))
    marks.commit_day(day, latest.select(F.coalesce("mark", F.lit(mark).cast("timestamp")).alias("mark")))


def billing_extract_by_mark(spark: SparkSession, base: str, root: str | None = None,
                            runs: tuple[str, ...] = ("2026-09-10", "2026-09-20", "2026-09-25", "2026-10-01")) -> DataFrame:
    """Billing extract after several runs, each of which continued from the mark that the run before stored."""
    root = root or work_dir(spark, "billing_extract_by_mark")
    for run in runs:
        extract_billing(spark, read_table(spark, base, "billing_lines"), root, date.fromisoformat(run))
    return DatedTable(spark, f"{root}/extract").current().select(*LINE_COLS, "first_run", "times_taken")


# -------------------------------------------------------------- scoring


def score_night(spark: SparkSession, events: DataFrame, scores: DataFrame, bands: DataFrame, root: str, day: date) -> None:
    """Score the opt-in events that arrived before midnight of ``day`` and have no score yet.

    ``events`` are deliveries (event_id, member_token, event_ts, ingest_ts), ``scores`` carry delivered_ts.  Events that
    find a score go to the table ``scored`` for good; the others wait in ``queue`` for the next night."""
    scored, queue = DatedTable(spark, f"{root}/scored"), DatedTable(spark, f"{root}/queue")
    if queue.has(day):
        return
    waiting = queue.current()
    arrived = events.where(F.col("ingest_ts") < _midnight(day))
    if waiting is not None:
        since = max(v // DatedTable.ATTEMPTS for v in queue.versions())
        arrived = arrived.where(F.col("ingest_ts") >= _midnight(date.fromisoformat(str(since))))
    arrived = first_deliveries(arrived).select(*EVENT_COLS)
    if waiting is not None:
        # Redeliveries of events that an earlier night handled are nothing new.
        known = scored.all_days(before=day).select("event_id").union(waiting.select("event_id"))
        arrived = waiting.unionByName(arrived.join(known, "event_id", "left_anti"))
    if not scored.has(day):
        best = asof_best(arrived, scores.where(F.col("delivered_ts") < _midnight(day)), ["member_token"], "event_ts", "effective_ts",
                         ["priority", "effective_ts", "score_id"], ["score_type_id", "score"])
        best = best.where("best is not null").select(*EVENT_COLS, "best.score_id", "best.score_type_id", "best.score")
        fits = ((best["score_type_id"] == bands["score_type_id"]) & (bands["valid_from"] <= best["event_ts"])
                & (bands["valid_to"].isNull() | (best["event_ts"] < bands["valid_to"])) & best["score"].between(bands["score_min"], bands["score_max"]))
        best = best.join(bands, fits, "left").groupBy(*EVENT_COLS, "score_id", "score").agg(F.min("band_code").alias("band_code"))
        scored.commit_day(day, best.withColumn("scored_run", date_lit(day)))
    done = scored.all_days().where(F.col("scored_run") == date_lit(day))
    queue.commit_day(day, arrived.join(done.select("event_id"), "event_id", "left_anti"))


def nightly_scoring_run(spark: SparkSession, base: str, root: str | None = None, first: str = "2026-09-02", last: str = "2026-10-01") -> DataFrame:
    """Opt-in events after a month of nightly scoring, those still waiting for a score included."""
    root = root or work_dir(spark, "nightly_scoring_run")
    events = activity(spark, base).where("etype = 'sub'").select("event_id", F.col("tok").alias("member_token"), "event_ts", "ingest_ts")
    delivered = read_table(spark, base, "score_deliveries").groupBy("score_id").agg(F.min("delivered_ts").alias("delivered_ts"))
    scores = read_table(spark, base, "member_scores").join(delivered, "score_id")
    day, end = date.fromisoformat(first), date.fromisoformat(last)
    while day <= end:
        score_night(spark, events, scores, read_table(spark, base, "score_bands"), root, day)
        day += timedelta(days=1)
    scored, queue = (DatedTable(spark, f"{root}/{name}") for name in ("scored", "queue"))
    columns = [*EVENT_COLS, "score_id", "score", "band_code", "scored_run"]
    return scored.all_days().select(*columns).unionByName(queue.current(), allowMissingColumns=True).select(*columns)
