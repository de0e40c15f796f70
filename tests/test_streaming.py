"""Streaming jobs: results equal the batch result, do not depend on how the
input is cut into files, and survive a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.operators.history import state_as_of
from ledgerlake.functions.columns import ts_lit
from ledgerlake.streaming import jobs as S


def land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in file order (made-up landing folder)."""
    df.repartitionByRange(parts, "change_seq").write.mode("append").parquet(folder)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(folder)


def test_stream_cdc_split_and_restart(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    expected = state_as_of(feed.distinct(), ["account_id"], "recordstamp", "change_seq",
                           ts_lit("2100-01-01T00:00:00Z")).select(*S.LIVE)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    early = feed.where(F.col("load_ts") < ts_lit("2026-09-15T00:00:00Z"))
    late = feed.where(F.col("load_ts") >= ts_lit("2026-09-15T00:00:00Z"))
    land(spark, early, landing, 3)
    first = S.stream_account_cdc(spark, sf001, root=f"{root}/job", source=stream_of(spark, landing, feed.schema))
    assert first.count() > 0
    # fold the first run's deltas into a snapshot; later batches read on top of it
    assert S.compact_account_state(spark, f"{root}/job") is not None
    assert sorted(S.account_state(spark, f"{root}/job").collect()) == sorted(first.collect())
    land(spark, late, landing + "_b", 4)
    # restart: same checkpoint, more files landed in the watched folder
    for f in os.listdir(landing + "_b"):
        if f.endswith(".parquet"):
            os.link(os.path.join(landing + "_b", f), os.path.join(landing, "b-" + f))
    final = S.stream_account_cdc(spark, sf001, root=f"{root}/job", source=stream_of(spark, landing, feed.schema))
    assert sorted(final.collect()) == sorted(expected.collect())


def test_stream_dedupe_keeps_one_row_per_change(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, feed, f"{root}/landing", 5)
    out = S.stream_dedupe_changes(spark, sf001, root=f"{root}/job",
                                  source=stream_of(spark, f"{root}/landing", feed.schema))
    assert out.count() == feed.select("account_id", "recordstamp", "change_seq").distinct().count()
    assert out.exceptAll(feed).count() == 0


def test_stream_cost_alerts_once_per_job(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs = spark.read.parquet(f"{sf001}/job_runs.parquet")
    jobs.write.parquet(f"{root}/landing")
    src = spark.readStream.schema(jobs.schema).parquet(f"{root}/landing")
    a = S.stream_cost_alerts(spark, sf001, root=f"{root}/job", source=src)
    # restart with the same files: no alert is raised twice
    src2 = spark.readStream.schema(jobs.schema).parquet(f"{root}/landing")
    b = S.stream_cost_alerts(spark, sf001, root=f"{root}/job", source=src2)
    expected = jobs.where((F.col("state") == "DONE") & (F.col("total_bytes_billed") > 2 ** 40)) \
        .select("job_id").distinct().count()
    assert a.count() == b.count() == expected
    assert b.select("job_id").distinct().count() == expected


def test_stream_hourly_usage_equals_batch(spark, sf001):
    p = spark.read.parquet(f"{sf001}/job_periods.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p.repartition(6).write.parquet(f"{root}/landing")
    src = spark.readStream.schema(p.schema).option("maxFilesPerTrigger", 2).parquet(f"{root}/landing")
    out = S.stream_hourly_slot_usage(spark, sf001, root=f"{root}/job", source=src)
    batch = p.groupBy(F.window("period_start", "1 hour").alias("w"), "reservation_id").agg(
        (F.sum(F.coalesce("period_slot_ms", F.lit(0))) / 3_600_000.0).alias("avg_slots"), F.count(F.lit(1)).alias("rows"))
    batch = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "reservation_id", "avg_slots", "rows")
    def norm(rows):
        return sorted((r[0], r[1], str(r[2]), round(r[3], 9), r[4]) for r in rows)
    assert norm(out.collect()) == norm(batch.collect())


def test_stream_ingest_json_exactly_once(spark, sf0001):
    from ledgerlake.plans.ingest import ACTIVITY_SCHEMA
    a = spark.read.parquet(f"{sf0001}/member_activity.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    # made-up landed files: good JSON lines plus one truncated line
    lines = a.select(F.to_json(F.struct(*a.columns), {"ignoreNullFields": "false",
                                                       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"))
    lines.repartition(3).write.text(landing)
    spark.createDataFrame([('{"event_id": 1, "member_tok',)], "value STRING").write.mode("append").text(landing)
    sink, rejects = S.stream_ingest_json(spark, landing, ACTIVITY_SCHEMA, f"{root}/job", max_files=1)
    sink2, _ = S.stream_ingest_json(spark, landing, ACTIVITY_SCHEMA, f"{root}/job", max_files=1)
    got = spark.read.parquet(sink2).drop("batch_id")
    assert got.exceptAll(a).count() == 0 and a.exceptAll(got).count() == 0
    assert spark.read.parquet(rejects).count() == 1
