"""Workload analytics over the exported query-job log.

Inputs: ``job_runs`` (one record per job, redelivered now and then, with
nested stages, labels, referenced tables and insights), ``job_periods``
(per-second timeline) and ``reservation_changes`` (capacity history).  A
slot is a unit of compute; cost is billed bytes per TiB times a price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (GIB, TIB, cost_from_bytes, date_lit, ms_between, strip_decorator,
                                          local_hour, ts_lit, utc_date, utc_hour, utc_hour_start)
from ledgerlake.operators.dedupe import pick_per_key
from ledgerlake.operators.sampling import sample_n
from ledgerlake.operators.sequences import capacity_batches as pack_batches
from ledgerlake.sources.tables import read_table

PRICE_PER_TIB = 6.25
JOB_KINDS = ["QUERY", "LOAD", "EXTRACT", "COPY"]


def jobs(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """``job_runs`` with one row per job (redeliveries are identical).

    ``where`` is applied before the de-duplication: copies of a job are
    identical, so the result is the same, and the filter reaches the
    Parquet scan and shrinks the shuffle."""
    df = read_table(spark, base, "job_runs")
    if where is not None:
        df = df.where(where)
    return df.dropDuplicates(["job_id"])


def done_with_times() -> Column:
    return (F.col("state") == "DONE") & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()


def completed(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Finished jobs with known start and end, one row per job."""
    cond = done_with_times() if where is None else done_with_times() & where
    return jobs(spark, base, cond)


def _table_path(t: Column) -> Column:
    return F.concat(t["project_id"], F.lit("."), t["dataset_id"], F.lit("."), t["table_id"])


def flatten_job_log(spark: SparkSession, base: str, price: float = PRICE_PER_TIB) -> DataFrame:
    """One analysis row per completed copy, query, extract or load job."""
    j = completed(spark, base, F.col("job_type").isin(JOB_KINDS))
    runtime = ms_between("start_time", "end_time")
    run_date = utc_date("creation_time")
    paths = F.filter(F.transform("referenced_tables", _table_path), lambda x: x.isNotNull())
    return j.select(
        "job_id", "project_id", "user_email", "job_type",
        run_date.alias("run_date"), utc_hour("creation_time").alias("run_hour"),
        (F.dayofweek(run_date) - 1).alias("weekday"),
        runtime.alias("runtime_ms"), ms_between("creation_time", "start_time").alias("queue_ms"),
        F.array_sort(F.array_distinct(paths)).alias("tables"),
        (F.col("total_bytes_processed").isNull() & F.col("total_slot_ms").isNull()
         & F.col("error_result").isNull()).alias("is_cached"),
        cost_from_bytes("total_bytes_billed", price).alias("cost"),
        F.when((runtime == 0) | F.col("total_slot_ms").isNull(), F.lit(0.0))
         .otherwise(F.col("total_slot_ms") / runtime).alias("avg_slots"),
        F.col("error_result.code").alias("error_code"))


def job_minute_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each completed job's average slots spread over the minutes it ran."""
    j = completed(spark, base)
    secs = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000))
    j = j.select("job_id", "start_time", "total_slot_ms", secs.alias("__s")).where(F.col("__s") > 0)
    minutes = F.sequence(F.lit(1), F.ceil(F.col("__s") / 60).cast("int"))
    return j.select(
        "job_id", F.explode(minutes).alias("minute_no"), "start_time", "__s", "total_slot_ms"
    ).select(
        "job_id", F.col("minute_no").cast("int"),
        F.timestamp_micros(F.unix_micros("start_time") + (F.col("minute_no").cast("bigint") - 1) * F.lit(60_000_000)).alias("minute_start"),
        F.coalesce(F.col("total_slot_ms") / (F.col("__s") * 1000), F.lit(0.0)).alias("avg_slots"))


def one_line(c: Column) -> Column:
    """Query text on one line: white-space runs become one space, trimmed."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def job_profile(spark: SparkSession, base: str, price: float = PRICE_PER_TIB) -> DataFrame:
    """Alert profile per completed job: cost, minutes, slots, one-line query."""
    j = completed(spark, base)
    minutes = F.round(ms_between("start_time", "end_time") / 60000.0, 2)
    return j.select(
        "job_id", "user_email",
        F.round(cost_from_bytes("total_bytes_billed", price), 2).alias("cost"),
        minutes.alias("minutes"),
        F.when((minutes == 0) | F.col("total_slot_ms").isNull(), F.lit(0.0))
         .otherwise(F.col("total_slot_ms") / (minutes * 60000)).alias("slots"),
        one_line(F.col("query")).alias("query_line"))


def cost_by_user_daily(spark: SparkSession, base: str, price: float = PRICE_PER_TIB) -> DataFrame:
    """Daily query spend per user, skipping script parents and zero-cost days."""
    j = jobs(spark, base, (F.col("job_type") == "QUERY") &
             (F.col("statement_type").isNull() | (F.col("statement_type") != "SCRIPT")))
    g = j.groupBy("user_email", utc_date("creation_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum(F.coalesce("total_bytes_billed", F.lit(0))).cast("bigint").alias("bytes_billed"),
        F.array_join(F.array_sort(F.collect_set("project_id")), ", ").alias("projects"))
    g = g.withColumn("cost", F.col("bytes_billed") / F.lit(TIB) * F.lit(price))
    return g.where(F.col("cost") != 0).select("user_email", "run_date", "jobs", "bytes_billed", "cost", "projects")


def reconcile_query_cost(spark: SparkSession, base: str, price: float = PRICE_PER_TIB) -> DataFrame:
    """Log-estimated query cost against billed analysis cost per project and day."""
    log = jobs(spark, base, F.col("job_type") == "QUERY").groupBy(
        "project_id", utc_date("creation_time").alias("day")).agg(
        F.sum(cost_from_bytes("total_bytes_billed", price)).alias("log_cost"))
    bill = read_table(spark, base, "billing_lines").where(
        (F.col("service") == "Warehouse") & (F.col("sku") == "Analysis") & F.col("project_id").isNotNull()
    ).groupBy("project_id", utc_date("usage_start_time").alias("day")).agg(F.sum("cost").alias("billed_cost"))
    j = log.join(bill, ["project_id", "day"], "full_outer")
    return j.select("project_id", "day", F.coalesce("log_cost", F.lit(0.0)).alias("log_cost"),
                    F.coalesce("billed_cost", F.lit(0.0)).alias("billed_cost")) \
            .withColumn("diff", F.col("billed_cost") - F.col("log_cost"))


def slot_usage_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Average slots per UTC hour by reservation, project, job type and user."""
    p = read_table(spark, base, "job_periods").where(
        F.col("statement_type").isNull() | (F.col("statement_type") != "SCRIPT"))
    return p.groupBy(utc_hour_start("period_start").alias("hour"), "reservation_id", "project_id",
                     "job_type", "user_email").agg(
        (F.sum(F.coalesce("period_slot_ms", F.lit(0))) / F.lit(3_600_000.0)).alias("avg_slots"),
        F.count_distinct("job_id").alias("jobs"))


def _capacity_changes(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "reservation_changes").distinct()
    cap = F.when((F.col("action") == "DELETE") | F.col("slot_capacity").isNull(), F.lit(0)) \
           .otherwise(F.col("slot_capacity")).cast("bigint")
    latest = c.groupBy("reservation_name", "change_timestamp").agg(F.max(cap).alias("capacity"))
    until = F.lead("change_timestamp").over(Window.partitionBy("reservation_name").orderBy("change_timestamp"))
    return latest.withColumn("until", until)


def capacity_at(instants: DataFrame, changes: DataFrame, res_col: str, ts_col: str) -> DataFrame:
    """Capacity in force at each instant: the reservation's latest change at
    or before it (equal stamps take the greater capacity), 0 before any.
    Each change has an end, so an instant meets one change."""
    at = instants[ts_col]
    j = instants.join(changes, (instants[res_col] == changes["reservation_name"]) & (changes["change_timestamp"] <= at)
                      & (changes["until"].isNull() | (at < changes["until"])), "left")
    return j.select(*[instants[c] for c in instants.columns], F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity"))


def reservation_utilization(spark: SparkSession, base: str, start: str = "2026-09-01T00:00:00Z",
                            end: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Mean slot use per reservation against the job-weighted capacity in
    force at job creation, plus the latest capacity."""
    lo, hi = ts_lit(start), ts_lit(end)
    span_ms = F.unix_millis(hi) - F.unix_millis(lo)
    j = jobs(spark, base, F.col("reservation_id").isNotNull() & (F.col("reservation_id") != ""))
    names = j.select("reservation_id").distinct()
    changes = _capacity_changes(spark, base)
    in_span = j.where((F.col("creation_time") >= lo) & (F.col("creation_time") < hi)) \
               .select("job_id", "reservation_id", "creation_time")
    per_job = capacity_at(in_span, changes, "reservation_id", "creation_time")
    cap = per_job.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("jobs"),
                                                F.avg("capacity").alias("mean_capacity"))
    latest = capacity_at(names.withColumn("__t", hi), changes, "reservation_id", "__t") \
        .select("reservation_id", F.col("capacity").alias("latest_capacity"))
    usage = read_table(spark, base, "job_periods").where(
        (F.col("period_start") >= lo) & (F.col("period_start") < hi)).groupBy("reservation_id").agg(
        F.sum("period_slot_ms").alias("__slot_ms"))
    out = names.join(cap, "reservation_id", "left").join(latest, "reservation_id", "left") \
               .join(usage, "reservation_id", "left")
    mean_usage = F.coalesce(F.col("__slot_ms"), F.lit(0)) / span_ms
    return out.select(
        "reservation_id", F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
        mean_usage.cast("double").alias("mean_usage"), F.col("mean_capacity").cast("double"),
        "latest_capacity",
        F.when(F.col("mean_capacity") != 0, mean_usage / F.col("mean_capacity")).cast("double").alias("utilization"))


def concurrency_with_pending(spark: SparkSession, base: str) -> DataFrame:
    """Per second with queued jobs: distinct running and pending jobs."""
    p = read_table(spark, base, "job_periods")
    g = p.groupBy("period_start").agg(
        F.count_distinct(F.when(F.col("state") == "RUNNING", F.col("job_id"))).alias("running_jobs"),
        F.count_distinct(F.when(F.col("state") == "PENDING", F.col("job_id"))).alias("pending_jobs"))
    return g.where(F.col("pending_jobs") > 0)


def stage_waits_by_hour(spark: SparkSession, base: str, min_job_slot_ms: int = 1_000_000,
                        min_stage_slot_ms: int = 10_000, tz: str = "America/New_York") -> DataFrame:
    """Mean wait of large stages of large jobs per local hour of creation."""
    j = jobs(spark, base, F.col("total_slot_ms") >= min_job_slot_ms)
    s = j.select(local_hour("creation_time", tz).alias("hour_local"),
                 F.inline("stages")).where(F.col("slot_ms") >= min_stage_slot_ms)
    return s.groupBy("hour_local").agg(F.count(F.lit(1)).alias("stages"),
                                       F.avg("wait_ms_avg").alias("mean_wait_ms"),
                                       F.max("wait_ms_max").alias("max_wait_ms"))


def job_peak_slots(spark: SparkSession, base: str) -> DataFrame:
    """Mean slots, peak stage slots and peak parallel inputs per job."""
    j = jobs(spark, base, F.col("stages").isNotNull() & (F.size("stages") > 0)
             & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    runtime = ms_between("start_time", "end_time")
    timed = F.filter("stages", lambda s: s["end_ms"] > s["start_ms"])
    return j.select(
        "job_id",
        F.when(runtime == 0, F.lit(0.0)).otherwise(F.col("total_slot_ms") / runtime).alias("mean_slots"),
        F.array_max(F.transform(timed, lambda s: s["slot_ms"] / (s["end_ms"] - s["start_ms"]))).alias("peak_stage_slots"),
        F.array_max(F.transform("stages", lambda s: s["parallel_inputs"])).alias("peak_parallel_inputs"))


ORIGIN_PREFIXES = [("scheduled_query_", "scheduled"), ("uijob_", "console"),
                   ("dagrun_", "orchestrator"), ("job_", "api")]


def classify_jobs(spark: SparkSession, base: str, price: float = PRICE_PER_TIB,
                  prefixes: list[tuple[str, str]] = ORIGIN_PREFIXES) -> DataFrame:
    """Origin by id prefix, billing mode, duration band, error flag and cost."""
    j = jobs(spark, base)
    origin = None
    for prefix, label in prefixes:
        cond = F.col("job_id").startswith(prefix)
        origin = F.when(cond, F.lit(label)) if origin is None else origin.when(cond, F.lit(label))
    origin = origin.otherwise(F.lit("other"))
    reserved = F.col("reservation_id").isNotNull() & (F.col("reservation_id") != "")
    dur = ms_between("start_time", "end_time")
    band = (F.when(F.col("start_time").isNull() | F.col("end_time").isNull(), F.lit("unknown"))
            .when(dur < 60_000, F.lit("short")).when(dur < 600_000, F.lit("medium")).otherwise(F.lit("long")))
    return j.select("job_id", origin.alias("origin"),
                    F.when(reserved, F.lit("reservation")).otherwise(F.lit("on_demand")).alias("billing"),
                    band.alias("duration_band"), F.col("error_result").isNotNull().alias("has_error"),
                    F.when(reserved, F.lit(0.0)).otherwise(cost_from_bytes("total_bytes_billed", price)).alias("cost"))


def job_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Jobs with performance insights and warning counts per day."""
    j = jobs(spark, base, F.size("insights") > 0)
    return j.groupBy(utc_date("creation_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("jobs_with_insights"),
        F.count_if(F.array_contains("insights", "SLOT_CONTENTION")).alias("contention_jobs"),
        F.count_if(F.array_contains("insights", "INSUFFICIENT_SHUFFLE_QUOTA")).alias("shuffle_jobs"),
        F.count_if(F.array_contains("insights", "INPUT_DATA_CHANGE")).alias("input_change_jobs"))


def slowest_runs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` slowest completed jobs, then the slowest runs of the
    slowest job's query text (a top-k report: the limit is the feature)."""
    c = completed(spark, base).select("job_id", "user_email", "query",
                                            ms_between("start_time", "end_time").alias("elapsed_ms"))
    order = [F.col("elapsed_ms").desc(), F.col("job_id").asc()]
    top = c.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over at most k rows
    overall = top.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("scope", F.lit("overall"))
    first_query = overall.where((F.col("rank") == 1) & F.col("query").isNotNull()).select(F.col("query").alias("__q"))
    same = c.join(F.broadcast(first_query), c["query"] == first_query["__q"]).drop("__q") \
            .orderBy(*order).limit(k)
    same = same.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("scope", F.lit("same_query"))
    cols = ["scope", "rank", "job_id", "user_email", "elapsed_ms"]
    return overall.select(*cols).unionByName(same.select(*cols))


TAG_PATTERN = r"^\s*-- tag:[ \t]*(\w+)"


def tagged_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Jobs tagged by a leading '-- tag:' comment or a team label, counted
    with elapsed time per tag."""
    j = jobs(spark, base)
    from_comment = F.when(F.col("query").rlike(TAG_PATTERN), F.regexp_extract("query", TAG_PATTERN, 1))
    team = F.get(F.filter("labels", lambda l: F.lower(l["key"]) == "team"), 0)["value"]
    tag = F.coalesce(from_comment, team, F.lit("untagged"))
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return j.groupBy(tag.alias("tag")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("state") == "DONE").alias("done_jobs"),
        F.coalesce(F.sum(F.when(both, ms_between("start_time", "end_time"))), F.lit(0)).cast("bigint")
         .alias("total_elapsed_ms"))


def label_value(key: str, exact: bool = True) -> Column:
    """Value of the first label with ``key`` (exact or case-insensitive)."""
    def matches(label: Column) -> Column:
        if exact:
            return label["key"] == key
        return F.lower(label["key"]) == key.lower()

    return F.get(F.filter("labels", matches), 0)["value"]


def latest_dag_runs(spark: SparkSession, base: str) -> DataFrame:
    """Latest run of each workflow task (``dag_id`` label) with status and minutes."""
    j = jobs(spark, base).withColumn("task", label_value("dag_id")).where(F.col("task").isNotNull())
    latest = pick_per_key(j.select("task", "creation_time", "job_id", "state", "error_result", "start_time", "end_time"),
                          ["task"], ["creation_time", "job_id"])
    return latest.select(
        "task", "job_id", "state",
        F.when(F.col("error_result").isNotNull(), F.lit("failed")).otherwise(F.lower("state")).alias("status"),
        F.round(ms_between("start_time", "end_time") / 60000.0, 2).alias("minutes"))


def runtime_median(spark: SparkSession, base: str) -> DataFrame:
    """Median and mean runtime of completed jobs per job type.

    Jobs are counted per (type, runtime) first, so the running count that
    finds the middle passes over distinct runtimes, not over jobs."""
    c = completed(spark, base).select("job_type", ms_between("start_time", "end_time").alias("rt"))
    per = c.groupBy("job_type").agg(F.count(F.lit(1)).alias("jobs"), F.count("rt").alias("__n"), F.avg("rt").alias("mean_ms"))
    counts = c.where(F.col("rt").isNotNull()).groupBy("job_type", "rt").agg(F.count(F.lit(1)).alias("__c"))
    upto = F.sum("__c").over(Window.partitionBy("job_type").orderBy("rt"))
    j = counts.withColumn("__upto", upto).join(per, "job_type")
    lo, hi = F.floor((F.col("__n") - 1) / 2), F.ceil((F.col("__n") - 1) / 2)
    holds = lambda i: F.when((F.col("__upto") > i) & (F.col("__upto") - F.col("__c") <= i), F.col("rt"))
    mid = j.groupBy("job_type").agg(((F.max(holds(lo)) + F.max(holds(hi))) / 2.0).alias("median_ms"))
    return per.join(mid, "job_type", "left").select("job_type", "jobs", F.col("median_ms").cast("double"),
                                                    F.col("mean_ms").cast("double"))


def healthy_project_share(spark: SparkSession, base: str, threshold: float = 0.75) -> DataFrame:
    """Per day, the share of projects whose done jobs mostly succeeded."""
    j = jobs(spark, base, F.col("state") == "DONE")
    per = j.groupBy(utc_date("creation_time").alias("day"), "project_id").agg(
        (F.count_if(F.col("error_result").isNull()) / F.count(F.lit(1))).alias("ratio"))
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("projects"),
                                  F.count_if(F.col("ratio") >= threshold).alias("healthy")) \
              .withColumn("share", F.col("healthy") / F.col("projects"))


def daily_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Each day's top project and top user by billed bytes; ties multiply."""
    j = jobs(spark, base).select(utc_date("creation_time").alias("day"), "project_id", "user_email",
                                 F.coalesce("total_bytes_billed", F.lit(0)).alias("b"))

    def leaders(dim: str, out: str) -> DataFrame:
        s = j.groupBy("day", dim).agg(F.sum("b").cast("bigint").alias(out))
        top = s.groupBy("day").agg(F.max(out).alias("__m"))
        return s.join(top, "day").where(F.col(out) == F.col("__m")).drop("__m")

    return leaders("project_id", "project_bytes").join(leaders("user_email", "user_bytes"), "day") \
        .select("day", "project_id", "project_bytes", "user_email", "user_bytes")


def capacity_batches(spark: SparkSession, base: str, cap: int = 1000) -> DataFrame:
    """Pack each project's jobs, in creation order, into batches of at most
    ``cap`` billed GiB."""
    j = jobs(spark, base).select(
        "project_id", "creation_time", "job_id",
        F.ceil(F.coalesce("total_bytes_billed", F.lit(0)) / F.lit(GIB)).cast("bigint").alias("w"))
    b = pack_batches(j, "project_id", ["creation_time", "job_id"], "w", "job_id", cap)
    return b.select("project_id", "batch_no", "jobs", "weight", F.col("last_item").alias("last_job_id"))


def job_sla_buckets(spark: SparkSession, base: str, on_time_min: float = 15, late_min: float = 20) -> DataFrame:
    """Jobs per project finishing on time, late or very late (creation to end)."""
    j = jobs(spark, base, F.col("creation_time").isNotNull() & F.col("end_time").isNotNull())
    minutes = (F.unix_micros("end_time") - F.unix_micros("creation_time")) / F.lit(60_000_000.0)
    return j.groupBy("project_id").agg(
        F.count_if(minutes <= on_time_min).alias("on_time"),
        F.count_if((minutes > on_time_min) & (minutes <= late_min)).alias("late"),
        F.count_if(minutes > late_min).alias("very_late"))


def sample_jobs(spark: SparkSession, base: str, n: int = 200, seed: int = 17) -> DataFrame:
    """Exactly ``n`` distinct jobs chosen uniformly with a seed (a sample)."""
    j = jobs(spark, base).select("job_id", "project_id", "user_email", "creation_time")
    return sample_n(j, "job_id", n, seed)


def dataset_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Create, change, export and error events with the affected table."""
    j = jobs(spark, base)
    st = F.col("statement_type")
    event = (F.when(F.col("error_result").isNotNull(), F.lit("error"))
             .when(st == "CREATE_TABLE_AS_SELECT", F.lit("create"))
             .when(st.isin("INSERT", "MERGE", "DELETE"), F.lit("change"))
             .when(F.col("job_type") == "EXTRACT", F.lit("export")))
    res = F.try_element_at("referenced_tables", F.lit(-1))
    return j.select("job_id", event.alias("event"), "creation_time", "user_email",
                    res["project_id"].alias("project_id"), res["dataset_id"].alias("dataset_id"),
                    strip_decorator(res["table_id"]).alias("table_id")).where(F.col("event").isNotNull())


LABEL_COLUMNS = ["team", "env", "dag_id", "task_id", "cost_center"]


def job_label_columns(spark: SparkSession, base: str, keys: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Labels as named columns (exact key match, first occurrence)."""
    j = jobs(spark, base)
    return j.select("job_id", *[label_value(k).alias(k) for k in keys],
                    F.size("labels").cast("int").alias("label_count"))


def _table_reads(spark: SparkSession, base: str) -> DataFrame:
    j = jobs(spark, base)
    r = j.select("job_id", "user_email", "creation_time", F.inline("referenced_tables"))
    return r.withColumn("table_id", strip_decorator("table_id"))


def last_access(spark: SparkSession, base: str) -> DataFrame:
    """Latest read of each table, decorators stripped from the name."""
    r = _table_reads(spark, base)
    g = r.groupBy("project_id", "dataset_id", "table_id").agg(
        F.min(F.struct((-F.unix_micros("creation_time")).alias("__t"), F.col("user_email"))).alias("__m"),
        F.count_distinct("job_id").alias("reads"))
    return g.select("project_id", "dataset_id", "table_id",
                    F.timestamp_micros(-F.col("__m.__t")).alias("last_read"),
                    F.col("__m.user_email").alias("last_user"), "reads")


def table_usage_windows(spark: SparkSession, base: str, as_of: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Distinct jobs and users per table over 1, 7, 15 and 30 days."""
    r = jobs(spark, base).select("job_id", "user_email", "creation_time", F.inline("referenced_tables"))
    age_ms = F.unix_millis(ts_lit(as_of)) - F.unix_millis("creation_time")
    day = 86_400_000
    r = r.withColumn("__age", age_ms).where(F.col("__age") < 30 * day)

    def jobs_in(days: int) -> Column:
        return F.count_distinct(F.when(F.col("__age") < days * day, F.col("job_id")))

    def users_in(days: int) -> Column:
        return F.count_distinct(F.when(F.col("__age") < days * day, F.col("user_email")))

    return r.groupBy("project_id", "dataset_id", "table_id").agg(
        jobs_in(1).alias("jobs_d1"), jobs_in(7).alias("jobs_d7"), jobs_in(15).alias("jobs_d15"),
        jobs_in(30).alias("jobs_d30"), users_in(7).alias("users_d7"), users_in(30).alias("users_d30"))


def job_run_durations(spark: SparkSession, base: str) -> DataFrame:
    """Mean seconds from a job's first running second to its done second in
    the timeline, per job type and project; jobs that never finish in the
    timeline are left out."""
    from ledgerlake.operators.sequences import process_durations
    p = read_table(spark, base, "job_periods").select("job_type", "project_id", "job_id", "period_start", "state")
    return process_durations(p, ["job_type", "project_id"], "job_id", "period_start", "state", "RUNNING", "DONE")


def second_costliest_jobs(spark: SparkSession, base: str, price: float = PRICE_PER_TIB) -> DataFrame:
    """Per project, the jobs at the second-highest billed cost (ties kept)."""
    from ledgerlake.operators.ranking import nth_highest
    j = jobs(spark, base, F.col("total_bytes_billed").isNotNull()).select(
        "project_id", "job_id", "user_email", cost_from_bytes("total_bytes_billed", price).alias("cost"))
    return nth_highest(j, ["project_id"], "cost", 2)


WRITE_STATEMENTS = ["CREATE_TABLE_AS_SELECT", "INSERT", "MERGE", "DELETE"]


def table_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Table-level lineage from the job log: for every job that writes a
    table (its last referenced table), one edge from each other table it
    reads.  Returns distinct (parent, child) table paths."""
    j = jobs(spark, base, F.col("statement_type").isin(WRITE_STATEMENTS) & (F.size("referenced_tables") > 0))
    paths = F.transform("referenced_tables", lambda t: F.concat_ws(
        ".", t["project_id"], t["dataset_id"], strip_decorator(t["table_id"])))
    w = j.select("job_id", paths.alias("__p"))
    child = F.element_at("__p", -1)
    return w.select(F.explode(F.array_distinct(F.slice("__p", 1, F.size("__p") - 1))).alias("parent"),
                    child.alias("child")).where(F.col("parent") != F.col("child")).distinct()


def dependency_report(spark: SparkSession, base: str, day: str = "2026-09-30") -> DataFrame:
    """Per workflow group (the dataset a job writes into) and day: each
    task (table written in the group), its direct parents with whether
    every write of the parent that day succeeded (NULL when the parent was
    not written that day), and its children outside the group.

    Columns: group_id, task, relation ('parent' or 'outside_child'),
    other_task, succeeded."""
    edges = table_lineage(spark, base)
    d = date_lit(day)
    j = jobs(spark, base, F.col("statement_type").isin(WRITE_STATEMENTS) & (F.size("referenced_tables") > 0))
    last = F.element_at("referenced_tables", -1)
    writes = j.select(F.concat_ws(".", last["project_id"], last["dataset_id"], strip_decorator(last["table_id"]))
                      .alias("table"), utc_date("creation_time").alias("day"),
                      ((F.col("state") == "DONE") & F.col("error_result").isNull()).alias("ok"))
    status = writes.where(F.col("day") == d).groupBy(F.col("table").alias("parent")).agg(
        F.bool_and("ok").alias("succeeded"))
    tasks = writes.select(F.col("table").alias("task")).distinct() \
        .withColumn("group_id", F.split("task", r"\.").getItem(1))
    parents = tasks.join(edges, F.col("task") == F.col("child")).join(status, "parent", "left").select(
        "group_id", "task", F.lit("parent").alias("relation"), F.col("parent").alias("other_task"), "succeeded")
    children = tasks.join(edges, F.col("task") == F.col("parent")).where(
        F.split("child", r"\.").getItem(1) != F.col("group_id")).select(
        "group_id", "task", F.lit("outside_child").alias("relation"), F.col("child").alias("other_task"),
        F.lit(None).cast("boolean").alias("succeeded"))
    return parents.unionByName(children)
