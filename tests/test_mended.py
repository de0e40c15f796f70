"""Cases that plain example data doesn't reach: numbering over many partitions, folder tables, hidden cycles, odd text."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.joins import HierarchyError, asof_best, hierarchy_levels
from ledgerlake.operators.ranking import stable_row_ids
from ledgerlake.plans import billing, catalog, workload
from ledgerlake.sinks.files import export_delimited, write_partitioned
from ledgerlake.sources.files import read_delimited
from ledgerlake.streaming import jobs as streaming


@pytest.mark.parametrize("partitions", [8, 200])
def test_row_ids_are_dense_over_many_rows(spark, partitions):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("a"), F.repeat(F.lit("x"), 20).alias("extra"))
    got = stable_row_ids(rows, ["a"], partitions=partitions).agg(F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(got) == (400_000, 0, 399_999)


def test_median_runtime_at_scale(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    got = {r.job_type: r.median_ms for r in workload.runtime_median(spark, base).collect()}
    done = workload.completed(spark, base).select("job_type", (F.unix_millis("end_time") - F.unix_millis("start_time")).alias("ms"))
    assert got == {r.job_type: r.m for r in done.groupBy("job_type").agg(F.percentile("ms", 0.5).alias("m")).collect()}


def test_streams_read_folder_tables(spark, sf0001, tmp_path):
    whole = streaming.stream_account_cdc(spark, sf0001)
    spark.read.parquet(f"{sf0001}/account_changes.parquet").repartition(3).write.parquet(f"{tmp_path}/account_changes.parquet")
    parts = streaming.stream_account_cdc(spark, str(tmp_path))
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming.stream_cost_alerts(spark, str(tmp_path))


def test_cycle_away_from_any_root_fails(spark):
    edges = spark.createDataFrame([(0, None), (1, 0), (5, 6), (6, 5)], "node INT, parent INT")
    with pytest.raises(HierarchyError):
        hierarchy_levels(edges, "node", "parent")


def test_delimited_export_keeps_text_exactly(spark, tmp_path):
    rows = spark.createDataFrame([("  padded ", 1), ("", 2), (None, 3), ('a "quoted", one', 4), ("two\nlines\r\nand more", 5)], "s STRING, n INT")
    back = read_delimited(spark, export_delimited(rows, str(tmp_path), "2026-10-01"), rows.schema, multiline=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == sorted(map(tuple, rows.collect()), key=lambda r: r[1])


def test_null_keys_match_nothing(spark):
    t = dt.datetime(2026, 9, 1)
    events = spark.createDataFrame([(None, t, 1), ("m", t, 2)], "m STRING, at TIMESTAMP, e INT")
    scores = spark.createDataFrame([(None, t, 5), ("m", t, 6)], "m STRING, eff TIMESTAMP, s INT")
    assert {r.e: r.best and r.best.s for r in asof_best(events, scores, ["m"], "at", "eff", ["s"], []).collect()} == {1: None, 2: 6}


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        write_partitioned(spark.range(200_000).select(F.lit("d").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x")), str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "t" / "day=d").glob("*.parquet"))) > 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_mentions_of_names_with_any_characters(spark, tmp_path, sf0001):
    jobs = spark.read.parquet(f"{sf0001}/job_runs.parquet").where("job_type = 'QUERY' and query is not null").limit(1)
    jobs.withColumn("query", F.lit("select 1 from `Sales EU.Café.v2` where a.b = 1")).write.parquet(f"{tmp_path}/job_runs.parquet")
    spark.createDataFrame([("sales eu", "café.V2"), ("sales eu", "other")], "dataset_id STRING, table_name STRING").write.parquet(f"{tmp_path}/table_catalog.parquet")
    assert [(r.table_name, r.jobs) for r in catalog.query_mentions(spark, str(tmp_path)).collect()] == [("café.V2", 1)]


def test_leaderboard_has_every_service(spark, sf0001):
    services = spark.read.parquet(f"{sf0001}/billing_lines.parquet").where("project_id is not null and usage_start_time >= timestamp'2026-09-01 00:00:00'").select("service").distinct().count()
    assert billing.service_leaderboard(spark, sf0001).select("service").distinct().count() == services


def test_minutes_of_jobs_over_half_an_hour(spark, sf0001, tmp_path):
    jobs = spark.read.parquet(f"{sf0001}/job_runs.parquet").where(workload.done_with_times()).limit(1)
    jobs.withColumn("end_time", F.expr("start_time + interval 3 hours")).write.parquet(f"{tmp_path}/job_runs.parquet")
    rows = workload.job_minute_timeline(spark, str(tmp_path)).orderBy("minute_no").collect()
    assert [r.minute_no for r in rows] == list(range(1, 181))
    assert rows[-1].minute_start - rows[0].minute_start == dt.timedelta(minutes=179)
