"""Ingestion of landed files: JSON-lines events with quarantine, streaming
ingestion of a landing folder, and date-shard families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.files import read_json_arrays, read_json_quarantine, read_log_lines, read_shards
from ledgerlake.streaming.jobs import stream_ingest_json

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("member_token", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("event_status", T.StringType()),
    T.StructField("sub_code", T.StringType()), T.StructField("campaign_token", T.StringType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("event_date", T.DateType()),
    T.StructField("ingest_ts", T.TimestampType()), T.StructField("amount", T.DoubleType()),
    T.StructField("props", T.StringType())])


def ingest_events_json(spark: SparkSession, source: str, table_root: str,
                       schema: T.StructType = ACTIVITY_SCHEMA, strict: bool = False) -> DataFrame:
    """Load JSON-lines files with a declared schema: good rows go to a table
    partitioned by ``event_date``; malformed lines go, with their raw text
    and file name, to a quarantine table.  ``strict`` fails on the first
    malformed line instead.  Returns the loaded table."""
    good, bad = read_json_quarantine(spark, source, schema, strict=strict)
    good.write.mode("errorifexists").partitionBy("event_date").parquet(f"{table_root}/events")
    bad.write.mode("errorifexists").parquet(f"{table_root}/quarantine")
    return spark.read.parquet(f"{table_root}/events").select(*[f.name for f in schema.fields])


def stream_ingest_events(spark: SparkSession, landing: str, root: str,
                         schema: T.StructType = ACTIVITY_SCHEMA, max_files: int = 1) -> DataFrame:
    """Append events from JSON files landing in ``landing``; malformed lines
    go to a rejects sink.  Returns the sink's rows."""
    sink, _ = stream_ingest_json(spark, landing, schema, root, max_files=max_files)
    return spark.read.parquet(sink).select(*[f.name for f in schema.fields])


def read_job_shard_range(spark: SparkSession, root: str, lo: str = "20260910", hi: str = "20260915",
                         prefix: str = "jobs_") -> DataFrame:
    """Job rows of the shards ``<prefix>lo`` .. ``<prefix>hi`` with the shard
    date as a column; other shards are not read."""
    return read_shards(spark, root, prefix, lo, hi).select("job_id", "creation_time", "shard_date")


INSTALL_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("install_id", "app_id", "app_name", "platform", "ios_ad_id", "android_ad_id", "customer_user_id", "event_name")],
    T.StructField("install_ts", T.TimestampType()), T.StructField("event_ts", T.TimestampType()), T.StructField("feed", T.StringType())])


def load_install_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Install events from vendor files that hold one JSON array each."""
    return read_json_arrays(spark, source, INSTALL_SCHEMA)


#: Platform, app name (which may hold blanks), and two whole numbers.
USAGE_LINE = r"(?s)^([^ ]*) (.*) ([0-9]+) ([0-9]+)\z"


def load_usage_logs(spark: SparkSession, source: str) -> DataFrame:
    """Hourly app usage from text logs named after their UTC hour (``YYYYMMDD-HH0000``); other lines are dropped."""
    lines = read_log_lines(spark, source, USAGE_LINE, ["platform", "app_name", "events", "installs"])
    hour = F.concat(F.regexp_extract("file_name", r"([0-9]{8}-[0-9]{6})", 1), F.lit("Z"))
    return lines.select(F.to_timestamp(hour, "yyyyMMdd-HHmmssXXX").alias("log_hour"), "platform", "app_name", F.col("events").cast("bigint"), F.col("installs").cast("bigint"))
