"""Cloud billing jobs over the hourly cost export (``billing_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import date_lit, ts_lit, utc_date, utc_day_range
from ledgerlake.plans.workload import jobs
from ledgerlake.session import work_dir
from ledgerlake.sinks.files import export_delimited, overwrite_partitions
from ledgerlake.sources.files import read_delimited
from ledgerlake.sources.tables import read_table


def billing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "billing_lines")


def spend_calendar(spark: SparkSession, base: str, month_start: str = "2026-09-01") -> DataFrame:
    """Spend per service for every day of a month, zero on days without lines."""
    start = date_lit(month_start)
    days = F.sequence(start, F.date_sub(F.add_months(start, 1), 1))
    b = billing(spark, base)
    services = b.select("service").distinct()
    calendar = services.select("service", F.explode(days).alias("day"))
    spend = b.where(utc_day_range("usage_start_time", start, F.add_months(start, 1))) \
        .withColumn("day", utc_date("usage_start_time")).groupBy("day", "service").agg(F.sum("cost").alias("cost"))
    return calendar.join(spend, ["day", "service"], "left").select(
        "day", "service", F.coalesce("cost", F.lit(0.0)).alias("cost"))


def spend_to_date(spark: SparkSession, base: str, as_of: str = "2026-10-01") -> DataFrame:
    """Quarter-to-date and month-to-date spend per project, with yesterday's
    top five projects ranked."""
    end = date_lit(as_of)
    yesterday = F.date_sub(end, 1)
    q_start = F.trunc(yesterday, "quarter")
    m_start = F.trunc(yesterday, "month")
    b = billing(spark, base).where(utc_day_range("usage_start_time", q_start, end)) \
        .withColumn("d", utc_date("usage_start_time"))
    g = b.groupBy("project_id").agg(
        F.sum("cost").alias("qtd_cost"),
        F.coalesce(F.sum(F.when(F.col("d") >= m_start, F.col("cost"))), F.lit(0.0)).alias("mtd_cost"),
        F.coalesce(F.sum(F.when(F.col("d") == yesterday, F.col("cost"))), F.lit(0.0)).alias("yesterday_cost"))
    # one row per project: a global window over an aggregated, small table
    r = F.rank().over(Window.orderBy(F.col("yesterday_cost").desc()))
    g = g.withColumn("__r", r)
    return g.select("project_id", "qtd_cost", "mtd_cost", "yesterday_cost",
                    F.when((F.col("__r") <= 5) & (F.col("yesterday_cost") > 0), F.col("__r")).cast("int")
                    .alias("yesterday_rank"))


BILLING_RULES = [
    (["egress"], "Network", "Egress"),
    (["storage"], "Storage", "Capacity"),
    (["analysis"], "Compute", "Query"),
    (["slot"], "Compute", "Capacity"),
    (["vcpu", "core", "ram"], "Compute", "Instance"),
    (["operations"], "Storage", "Operations"),
]


def classify_lines(df: DataFrame, rules=BILLING_RULES) -> DataFrame:
    """Add ``category`` and ``usage_type`` from ordered SKU substring rules
    (case-insensitive, first match wins); unmatched lines fall back to the
    service and 'Other'."""
    sku = F.lower(F.col("sku"))
    cat = typ = None
    for words, c, t in rules:
        cond = None
        for w in words:
            x = sku.contains(w.lower())
            cond = x if cond is None else cond | x
        cond = F.coalesce(cond, F.lit(False))
        cat = F.when(cond, F.lit(c)) if cat is None else cat.when(cond, F.lit(c))
        typ = F.when(cond, F.lit(t)) if typ is None else typ.when(cond, F.lit(t))
    return df.withColumn("category", cat.otherwise(F.col("service"))) \
             .withColumn("usage_type", typ.otherwise(F.lit("Other")))


def classify_billing(spark: SparkSession, base: str) -> DataFrame:
    """Lines and cost per (service, category, usage type)."""
    c = classify_lines(billing(spark, base))
    return c.groupBy("service", "category", "usage_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cost").alias("cost"))


def _daily_project(spark: SparkSession, base: str) -> DataFrame:
    return billing(spark, base).where(F.col("project_id").isNotNull()).groupBy(
        "project_id", utc_date("usage_start_time").alias("day")).agg(F.sum("cost").alias("cost"))


def project_spend_growth(spark: SparkSession, base: str) -> DataFrame:
    """Daily cost per project with running total and percent change on the
    project's previous day with spend."""
    d = _daily_project(spark, base)
    w = Window.partitionBy("project_id").orderBy("day")
    prev = F.lag("cost").over(w)
    return d.select("project_id", "day", "cost",
                    F.sum("cost").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_cost"),
                    F.when(prev != 0, (F.col("cost") - prev) / prev * 100).alias("pct_change"))


def spend_moving_average(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """N-row moving sum and mean of total daily spend, full windows only."""
    d = billing(spark, base).groupBy(utc_date("usage_start_time").alias("day")).agg(
        F.sum("cost").alias("day_cost"))
    # one row per day: the global window runs over an aggregated table
    w = Window.orderBy("day")
    s = d.withColumn("__rn", F.row_number().over(w)) \
         .withColumn("sum_7", F.sum("day_cost").over(w.rowsBetween(1 - n, 0)))
    return s.where(F.col("__rn") >= n).select("day", "day_cost", "sum_7", (F.col("sum_7") / n).alias("avg_7"))


PIVOT_SERVICES = [("Warehouse", "warehouse"), ("Object Storage", "object_storage"), ("Compute", "compute"),
                  ("Stream Processing", "stream_processing"), ("Workflow Orchestration", "workflow_orchestration"),
                  ("Networking", "networking")]


def spend_by_service_pivot(spark: SparkSession, base: str, month_start: str = "2026-09-01",
                           services=PIVOT_SERVICES) -> DataFrame:
    """One row per project, one column of monthly spend per service.  The
    pivot values are given, so no extra job discovers them."""
    start = date_lit(month_start)
    b = billing(spark, base).where(utc_day_range("usage_start_time", start, F.add_months(start, 1)))
    p = b.groupBy("project_id").pivot("service", [s for s, _ in services]).agg(F.sum("cost"))
    cols = [F.coalesce(F.col(f"`{s}`"), F.lit(0.0)).alias(c) for s, c in services]
    out = p.select("project_id", *cols)
    total = None
    for _, c in services:
        total = F.col(c) if total is None else total + F.col(c)
    return out.withColumn("total", total)


def daily_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("project_id", utc_date("usage_start_time").alias("usage_date")).agg(
        F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("line_count"))


def refresh_daily_spend(spark: SparkSession, base: str, cutoff: str = "2026-09-25T00:00:00Z") -> DataFrame:
    """Refresh the daily spend summary: recompute only the days that lines
    exported at or after ``cutoff`` touch, rewriting just those partitions."""
    lines = billing(spark, base)
    root = work_dir(spark, "refresh_daily_spend")
    summary_path = f"{root}/summary"
    existing = lines.where(F.col("export_time") < ts_lit(cutoff))
    overwrite_partitions(daily_summary(existing), summary_path, ["usage_date"])
    delta = lines.where(F.col("export_time") >= ts_lit(cutoff))
    touched = delta.select(utc_date("usage_start_time").alias("usage_date")).distinct()
    affected = lines.withColumn("__d", utc_date("usage_start_time")).join(
        touched, F.col("__d") == touched["usage_date"], "left_semi").drop("__d")
    overwrite_partitions(daily_summary(affected), summary_path, ["usage_date"])
    return spark.read.parquet(summary_path).select("project_id", "usage_date", "cost", "line_count")


def incremental_billing_extract(spark: SparkSession, base: str, mark: str = "2026-09-20T00:00:00Z",
                                lookback_days: int = 2, state_dir: str | None = None) -> DataFrame:
    """Lines exported after the stored mark minus a look-back, with the next
    mark; the mark is stored only after the extract is written."""
    root = state_dir or work_dir(spark, "incremental_billing_extract")
    marks = f"{root}/marks"
    lo = F.timestamp_micros(F.unix_micros(ts_lit(mark)) - F.lit(lookback_days * 86_400_000_000))
    rows = billing(spark, base).where(F.col("export_time") > lo).select(
        "line_id", "project_id", "service", "usage_start_time", "cost", "export_time")
    nxt = rows.agg(F.max("export_time").alias("next_mark"))
    out = rows.crossJoin(nxt)
    out.write.mode("overwrite").parquet(f"{root}/extract")
    written = spark.read.parquet(f"{root}/extract")
    written.agg(F.max("next_mark").alias("mark")).write.mode("append").parquet(marks)
    return written


def query_cost_chargeback(spark: SparkSession, base: str) -> DataFrame:
    """Billed query cost of each project and day, charged to its users in proportion to their bytes.

    What no user can be charged for stays on the project, so all charges add up to the bill."""
    billed = billing(spark, base).where("service = 'Warehouse' and sku = 'Analysis'").groupBy("project_id", utc_date("usage_start_time").alias("usage_date")).agg(F.sum("cost").alias("cost"))
    query = (F.col("job_type") == "QUERY") & (F.coalesce("statement_type", F.lit("")) != "SCRIPT") & (F.col("total_bytes_billed") > 0)
    users = jobs(spark, base, query).groupBy("project_id", utc_date("creation_time").alias("usage_date"), "user_email").agg(F.sum("total_bytes_billed").alias("bytes_billed"))
    totals = users.groupBy("project_id", "usage_date").agg(F.sum("bytes_billed").alias("total"))
    rows = billed.join(totals, ["project_id", "usage_date"], "left").join(users, ["project_id", "usage_date"], "left")
    share = F.coalesce(F.col("cost") * F.col("bytes_billed") / F.col("total"), "cost")
    return rows.select("project_id", "usage_date", "user_email", F.coalesce("bytes_billed", F.lit(0)).cast("bigint").alias("bytes_billed"), share.alias("charged_cost"))


BILLING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("billing_account_id", T.StringType()),
    T.StructField("project_id", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("taxonomy", T.StringType()),
    T.StructField("usage_start_time", T.TimestampType()), T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("usage_amount", T.DoubleType()), T.StructField("usage_unit", T.StringType()),
    T.StructField("cost", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField("export_time", T.TimestampType())])


def export_billing_csv(spark: SparkSession, base: str, as_of: str = "2026-10-01",
                       rows_per_file: int = 100_000) -> DataFrame:
    """Export billing lines as headered CSV under a dated folder and read
    them back with the declared schema."""
    root = work_dir(spark, "export_billing_csv")
    path = export_delimited(billing(spark, base), root, as_of, rows_per_file=rows_per_file)
    return read_delimited(spark, path, BILLING_SCHEMA, multiline=True)


def service_leaderboard(spark: SparkSession, base: str, month_start: str = "2026-09-01") -> DataFrame:
    """Projects ranked by monthly spend inside each service, costliest first."""
    start = date_lit(month_start)
    b = billing(spark, base).where(utc_day_range("usage_start_time", start, F.add_months(start, 1))
                                   & F.col("project_id").isNotNull())
    spend = b.groupBy("service", "project_id").agg(F.sum("cost").alias("cost"))
    rank = F.row_number().over(Window.partitionBy("service").orderBy(F.desc("cost"), "project_id"))
    return spend.select("service", rank.cast("int").alias("rank"), "project_id")
