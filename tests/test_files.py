"""Readers and sinks of files, with text that is easily changed on its way."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from ledgerlake.plans import ingest
from ledgerlake.sinks import files as sinks
from ledgerlake.sources import files as sources
from ledgerlake.sinks.versioned import list_dirs


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bucket_folders_hold_every_row(spark, folder):
    texts = ['a|b', 'say "hi"', "two\nlines", "\r\n", " outer ", "", None, "é\\", '"']
    rows = [(k - 4, text, 0.5 * k) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "k BIGINT, text STRING, amount DOUBLE")
    path = sinks.export_buckets(df, f"{folder}/out", 3, "k")
    got = sources.read_delimited(spark, path, df.schema, sep="|", multiline=True).collect()
    assert sorted(got, key=lambda r: r.k) == [(*row, row[0] % 3) for row in rows]
    listed = sources.file_inventory(spark, path, "*.csv").collect()
    assert {r.path.split("/")[-2] for r in listed} == {"bucket=0", "bucket=1", "bucket=2"} and all(r.length > 0 and r.modificationTime for r in listed)


def test_partition_folders_become_columns(spark, folder):
    df = spark.range(6).selectExpr("id", "id % 2 AS half")
    df.write.partitionBy("half").format("json").save(f"{folder}/parts")
    got = sources.read_partitioned(spark, f"{folder}/parts", "json", df.schema).where("half = 1")
    assert sorted((r.id, r.half) for r in got.collect()) == [(1, 1), (3, 1), (5, 1)]


def test_save_modes(spark, folder):
    df = spark.range(3)
    for mode, count in (("errorifexists", 3), ("append", 6), ("ignore", 6), ("overwrite", 3)):
        assert spark.read.json(sinks.write_files(df, f"{folder}/modes", "json", mode)).count() == count
    with pytest.raises(PySparkException):
        sinks.write_files(df, f"{folder}/modes", "json")


def test_usage_lines(spark, folder):
    # Made-up log lines; two of them don't fit.
    lines = ["usage log", "ios  My  App  3 2", "android Maps 2024 10 9", "ios  1 1", " x 4 4", "ios Maps three 3", "ios Maps 7 7 "]
    with open(f"{folder}/usage_20260930-230000.log", "w") as file:
        file.write("\n".join(lines) + "\n")
    got = ingest.load_usage_logs(spark, folder).collect()
    assert {r.log_hour.astimezone(timezone.utc) for r in got} == {datetime(2026, 9, 30, 23, tzinfo=timezone.utc)}
    assert sorted(tuple(r)[1:] for r in got) == [("", "x", 4, 4), ("android", "Maps 2024", 10, 9), ("ios", "", 1, 1), ("ios", " My  App ", 3, 2)]


def test_json_arrays(spark, folder):
    with open(f"{folder}/a.json", "w") as file:
        file.write('[\n{"install_id": "", "app_name": " \\n\\"é", "event_ts": "2026-09-01T00:00:00.000001Z"}\n,{"install_id": null}]')
    with open(f"{folder}/b.json", "w") as file:
        file.write("[]")
    got = ingest.load_install_arrays(spark, folder).select("install_id", "app_name", "event_ts").collect()
    assert sorted((r.install_id is None, r.install_id, r.app_name, r.event_ts and r.event_ts.microsecond) for r in got) == [(False, "", ' \n"é', 1), (True, None, None, None)]
    with open(f"{folder}/c.json", "w") as file:
        file.write('[{"install_id": "x"')  # made-up broken file
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest.load_install_arrays(spark, folder).collect()


def test_publisher_removes_only_its_own_old_copies(spark, folder):
    foreign = f"{folder}/snapshot_date=2026-09-01"
    spark.range(1).write.parquet(foreign)
    publisher = sinks.SnapshotPublisher(spark, folder, "published_numbers")
    for k, day in enumerate(("2026-09-20", "2026-09-24", "2026-10-01")):
        assert publisher.publish(spark.range(k + 1), day).count() == k + 1
    assert list_dirs(spark, folder) == [f"snapshot_date={day}" for day in ("2026-09-01", "2026-09-24", "2026-10-01")]
    assert publisher.expired("2026-10-01") == ["snapshot_date=2026-09-01"]
    assert spark.table("published_numbers").count() == 3
