"""File sinks: delimited exports, partition-aware overwrites, bucketed
tables and dated snapshots behind a stable view."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.versioned import delete_own, list_dirs

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                **options) -> str:
    """Write ``df`` as ``fmt`` files with a save mode (append, overwrite,
    errorifexists, ignore)."""
    df.write.mode(mode).format(fmt).options(**options).save(path)
    return path


def _delimited(df: DataFrame, sep: str, rows_per_file: int, mode: str) -> DataFrameWriter:
    """Headered text files whose fields come back as they were: NULL and '' differ, blanks, quotes and line breaks stay."""
    return (df.write.mode(mode).option("header", True).option("sep", sep).option("quoteAll", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n")
            .option("escape", '"').option("timestampFormat", ISO_MICROS)
            .option("maxRecordsPerFile", rows_per_file))


def export_delimited(df: DataFrame, root: str, as_of: str, sep: str = ",",
                     rows_per_file: int = 1_000_000, mode: str = "errorifexists") -> str:
    """Headered, quoted delimited files under ``root/<as_of>/``, at most
    ``rows_per_file`` rows per file; timestamps as ISO-8601 with offset and
    microseconds.  Returns the dated folder."""
    path = f"{root.rstrip('/')}/{as_of}"
    _delimited(df, sep, rows_per_file, mode).csv(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      sort_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Partitioned layout: rows are gathered by the partition columns so each
    task writes few partitions, large ones split over several tasks, then sorted within partitions (clustering
    that gives tight min/max statistics for data skipping)."""
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         sort_by: Sequence[str] = ()) -> str:
    """Replace only the partitions present in ``df``; others stay as they are."""
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path))
    return path


def write_bucketed(df: DataFrame, table: str, n: int, key: Sequence[str] | str,
                   path: str | None = None, sort: bool = True) -> str:
    """Hash-bucketed catalog table; joins of two tables bucketed the same
    way on the join key need no shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    w = df.write.mode("overwrite").bucketBy(n, *keys)
    if sort:
        w = w.sortBy(*keys)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)
    return table


def export_buckets(df: DataFrame, path: str, n: int, key: str, sep: str = "|", rows_per_file: int = 1_000_000) -> str:
    """Delimited files in ``n`` folders ``bucket=0``, ``bucket=1``, ... by the number ``key`` modulo ``n``, never negative."""
    out = df.withColumn("bucket", F.pmod(F.col(key), F.lit(n)).cast("int")).hint("rebalance", "bucket")
    _delimited(out, sep, rows_per_file, "errorifexists").partitionBy("bucket").csv(path)
    return path


class SnapshotPublisher:
    """Dated copies ``root/snapshot_date=<day>`` of a table, with ``view`` always showing the last one published.

    Copies that this publisher made are removed once they are more than ``keep_days`` older than the newest; those of
    other runs stay, and ``expired`` names them for whoever owns the folder."""

    def __init__(self, spark: SparkSession, root: str, view: str, keep_days: int = 7):
        self.spark, self.root, self.view, self.keep_days = spark, root.rstrip("/"), view, keep_days
        self.made: list[str] = []

    def publish(self, df: DataFrame, day: str) -> DataFrame:
        """Write the copy of ``day``, repoint the view at it, then remove old copies."""
        name = f"snapshot_date={day}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        self.made.append(name)
        self.spark.read.parquet(f"{self.root}/{name}").createOrReplaceTempView(self.view)
        for old in set(self.expired(day)) & set(self.made):
            delete_own(self.spark, f"{self.root}/{old}")
            self.made.remove(old)
        return self.spark.table(self.view)

    def expired(self, day: str) -> list[str]:
        """Names of the copies more than ``keep_days`` older than ``day``."""
        limit = (date.fromisoformat(day) - timedelta(days=self.keep_days)).isoformat()
        return [name for name in list_dirs(self.spark, self.root) if name.startswith("snapshot_date=") and name.split("=", 1)[1] < limit]


def save_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None) -> str:
    """Create or load a catalog table.  ``overwrite`` replaces it (create
    as select / truncate and load); ``append`` inserts by column *name*:
    the frame is aligned to the table's column order and columns it lacks
    are NULL."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        target = spark.table(name).schema
        aligned = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in target.fields])
        aligned.write.insertInto(name)
        return name
    w = df.write.mode(mode)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return name


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, truncate: bool = True) -> None:
    """Empty and reload a serving table over JDBC (truncate keeps the
    table's definition and grants)."""
    (df.write.mode("overwrite").option("truncate", truncate)
       .jdbc(url, table, properties=properties or {}))
