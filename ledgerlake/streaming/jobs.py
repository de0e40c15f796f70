"""Streaming jobs: change-feed apply, de-duplication, cost alerts, hourly
slot usage and JSON ingestion.

All queries checkpoint to a folder under the shared checkpoint root, and
every micro-batch write is idempotent: a batch writes to a location named
by its batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it.  ``availableNow``
triggers process what is there and stop, which suits scheduled runs; the
same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import TIB
from ledgerlake.operators.dedupe import pick_per_key
from ledgerlake.session import work_dir
from ledgerlake.sinks.files import ISO_MICROS
from ledgerlake.sinks.versioned import VersionedTable, exists, is_dir, list_dirs
from ledgerlake.sources.files import CORRUPT
from ledgerlake.sources.tables import table_path


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's files read as a stream, oldest file first; the table is a
    folder of part files or a single file."""
    path = table_path(base, name)
    r = spark.readStream.schema(spark.read.parquet(path).schema).option("latestFirst", False)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return r.parquet(path)
    # a stream watches folders: pick the one file by its name
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_available(query_writer, checkpoint: str):
    """Start a writer with an availableNow trigger and wait for it."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ----------------------------------------------------------- change feed

KEY, TS, SEQ, FLAG = "account_id", "recordstamp", "change_seq", "operation_flag"
LIVE = ["account_id", "recordstamp", "change_seq", "balance", "status", "account_name", "region_code"]


def latest_changes(rows: DataFrame) -> DataFrame:
    """Newest change per account by (stamp, sequence).  Deletes are kept
    as tombstones, so an older late change never revives or overwrites a
    newer one, and the result does not depend on how the feed is cut."""
    cols = [KEY, TS, SEQ, FLAG, "balance", "status", "account_name", "region_code"]
    return pick_per_key(rows.select(*cols), [KEY], [TS, SEQ])


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, f"{root}/snapshots"):
        if name.startswith("upto=") and exists(spark, f"{root}/snapshots/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def account_state(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts: the newest change per account over the latest
    compacted snapshot plus the deltas of later batches (partition pruning
    skips the compacted ones), tombstones dropped at the end."""
    deltas = f"{root}/deltas"
    snaps = _snapshots(spark, root)
    rows = spark.read.parquet(deltas)
    if snaps:
        rows = rows.where(F.col("batch_id") > snaps[-1]).drop("batch_id").unionByName(
            spark.read.parquet(f"{root}/snapshots/upto={snaps[-1]}"))
    return latest_changes(rows).where(F.coalesce(F.col(FLAG), F.lit("I")) != "D").select(*LIVE)


def compact_account_state(spark: SparkSession, root: str) -> int | None:
    """Fold the previous snapshot and all deltas up to the newest batch into
    a new snapshot ``snapshots/upto=<batch>`` (tombstones kept), so later
    reads scan one snapshot plus few deltas.  Returns the batch folded up to."""
    deltas = f"{root}/deltas"
    batches = [int(n.split("=", 1)[1]) for n in list_dirs(spark, deltas) if n.startswith("batch_id=")]
    if not batches:
        return None
    upto = max(batches)
    snaps = _snapshots(spark, root)
    rows = spark.read.parquet(deltas).where(F.col("batch_id") <= upto)
    if snaps:
        rows = rows.where(F.col("batch_id") > snaps[-1]).drop("batch_id").unionByName(
            spark.read.parquet(f"{root}/snapshots/upto={snaps[-1]}"))
    latest_changes(rows).write.mode("errorifexists").parquet(f"{root}/snapshots/upto={upto}")
    return upto


def stream_account_cdc(spark: SparkSession, base: str, root: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Keep the accounts table current from the change feed read as a
    stream; survives restarts through the checkpoint.

    Each micro-batch reduces its rows to the newest change per account and
    writes them under ``batch_id=<n>`` (overwritten on replay, so a batch
    is applied once).  Work per batch is proportional to the batch, not to
    the table; the current table is the newest change per account over the
    deltas (``account_state``), a partial aggregate on the executors, and
    ``compact_account_state`` folds old deltas into a snapshot."""
    root = root or work_dir(spark, "stream_account_cdc")
    deltas = f"{root}/deltas"
    stream = source if source is not None else stream_table(spark, base, "account_changes")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (latest_changes(batch.distinct()).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(deltas))

    run_available(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")
    if not exists(spark, deltas):
        return spark.createDataFrame([], stream.select(*LIVE).schema)
    return account_state(spark, root)


def stream_dedupe_changes(spark: SparkSession, base: str, root: str | None = None, delay_days: int = 4,
                          source: DataFrame | None = None) -> DataFrame:
    """Drop repeated deliveries of a change (same account, stamp and
    sequence) from the streaming feed.

    Each batch is de-duplicated, then checked against earlier output with
    stamps no more than ``delay_days`` behind the greatest stamp seen, so
    the lookup stays bounded.  Late rows are never dropped, only repeats.
    Output is appended per batch under ``batch_id=<n>`` (overwritten on
    replay)."""
    root = root or work_dir(spark, "stream_dedupe_changes")
    sink = f"{root}/sink"
    keys = [KEY, TS, SEQ]
    stream = source if source is not None else stream_table(spark, base, "account_changes")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(keys)
        if exists(spark, sink):
            earlier = spark.read.parquet(sink).where(F.col("batch_id") < batch_id)
            bound = earlier.agg(F.max(TS).alias("__m"))
            window = earlier.crossJoin(bound).where(
                F.col(TS) >= F.col("__m") - F.expr(f"INTERVAL {delay_days} DAYS")).select(*keys)
            rows = rows.join(window, keys, "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    run_available(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")
    return spark.read.parquet(sink).drop("batch_id")


def stream_cost_alerts(spark: SparkSession, base: str, root: str | None = None, limit_bytes: int = 2 ** 40,
                       price: float = 6.25, source: DataFrame | None = None) -> DataFrame:
    """Alert on each completed job billed above ``limit_bytes``; the alert
    ids are kept in the streaming state, so a redelivered job or a restart
    never raises a second alert."""
    root = root or work_dir(spark, "stream_cost_alerts")
    jobs = source if source is not None else stream_table(spark, base, "job_runs")
    alerts = jobs.where((F.col("state") == "DONE") & (F.col("total_bytes_billed") > F.lit(limit_bytes))) \
        .select("job_id", "user_email", "project_id", F.col("total_bytes_billed").alias("bytes_billed"),
                F.round(F.col("total_bytes_billed") / F.lit(TIB) * F.lit(price), 2).alias("cost"), "end_time") \
        .dropDuplicates(["job_id"])
    run_available(alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/alerts"),
                  f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def stream_hourly_slot_usage(spark: SparkSession, base: str, root: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Tumbling one-hour slot usage per reservation.  The timeline is not in
    time order, so no watermark drops rows: the window state holds one row
    per (hour, reservation) and every batch rewrites the complete result."""
    root = root or work_dir(spark, "stream_hourly_slot_usage")
    p = source if source is not None else stream_table(spark, base, "job_periods")
    agg = p.groupBy(F.window("period_start", "1 hour").alias("w"), "reservation_id").agg(
        (F.sum(F.coalesce("period_slot_ms", F.lit(0))) / F.lit(3_600_000.0)).alias("avg_slots"),
        F.count(F.lit(1)).alias("rows"))
    out = f"{root}/windows"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "reservation_id", "avg_slots", "rows") \
             .write.mode("overwrite").parquet(f"{out}/v{batch_id:06d}")

    run_available(agg.writeStream.outputMode("complete").foreachBatch(each_batch), f"{root}/checkpoint")
    latest = VersionedTable(spark, out).current()
    return latest


def stream_ingest_json(spark: SparkSession, source_dir: str, schema: T.StructType, root: str,
                       partition_by: list[str] | None = None, max_files: int | None = None) -> tuple[str, str]:
    """Append JSON-lines files landing in ``source_dir`` to a Parquet sink,
    setting malformed lines aside (raw text and file name) in a rejects
    sink.  Returns the (sink, rejects) paths.  Restarts resume from the
    checkpoint; replayed batches overwrite their own ``batch_id`` folder."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    r = (spark.readStream.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
         .option("timestampFormat", ISO_MICROS))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    stream = r.json(source_dir).withColumn("__file", F.col("_metadata.file_name"))
    sink, rejects = f"{root}/sink", f"{root}/rejects"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "__file").withColumn("batch_id", F.lit(batch_id))
        bad = batch.where(F.col(CORRUPT).isNotNull()).select(
            F.col(CORRUPT).alias("raw"), F.col("__file").alias("file_name"), F.lit(batch_id).alias("batch_id"))
        parts = ["batch_id"] + list(partition_by or [])
        good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(sink)
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rejects)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")
    return sink, rejects


def stream_route_by_event_date(spark: SparkSession, source: DataFrame, root: str, date_col: str = "event_date") -> str:
    """File streamed rows under the day they happened (``date_col``), not
    the day they arrived; late rows land in old day folders and nothing is
    dropped.  The file sink's commit log makes restarts exactly-once."""
    out = f"{root}/by_{date_col}"
    run_available(source.writeStream.format("parquet").outputMode("append").option("path", out)
                  .partitionBy(date_col), f"{root}/checkpoint")
    return out
