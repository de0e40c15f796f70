"""Versioned Parquet tables.

A table is a folder of numbered versions (``v000001``, ``v000002`` ...).
A job computes the next state from the current version and writes it as a
new version; the current version is the highest one whose write finished
(it has a ``_SUCCESS`` marker).  Readers of the old version are never
disturbed, and a failed write leaves the previous version current.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class VersionedTable:
    """A folder of immutable table versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        fs, marks, _ = _fs(self.spark, f"{self.root}/v*/_SUCCESS")
        names = [st.getPath().getParent().getName() for st in fs.globStatus(marks) or ()]
        return sorted(int(name[1:]) for name in names if name[1:].isdigit())

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def current(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.current_version() or 0) + 1
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(v))
        return v


class DatedTable(VersionedTable):
    """A versioned table whose versions belong to runs, each named by its day.

    A run that finished is never repeated, and one that failed halfway leaves its folder alone and writes a new one,
    so that a job can be started again at any time."""

    ATTEMPTS = 100

    @staticmethod
    def _number(day: date) -> int:
        return int(day.strftime("%Y%m%d"))

    def has(self, day: date) -> bool:
        return any(v // self.ATTEMPTS == self._number(day) for v in self.versions())

    def commit_day(self, day: date, df: DataFrame) -> None:
        """Write ``df`` as the version of ``day``."""
        tried = [n for n in list_dirs(self.spark, self.root) if n.startswith(f"v{self._number(day)}")]
        df.write.mode("errorifexists").parquet(self.path(self._number(day) * self.ATTEMPTS + len(tried)))

    def before(self, day: date) -> DataFrame | None:
        """The newest version of an earlier day."""
        earlier = [v for v in self.versions() if v // self.ATTEMPTS < self._number(day)]
        return self.spark.read.parquet(self.path(earlier[-1])) if earlier else None

    def all_days(self, before: date = date.max) -> DataFrame | None:
        """The rows of every day's version together, for tables that each run adds to."""
        newest = {v // self.ATTEMPTS: v for v in self.versions() if v // self.ATTEMPTS < self._number(before)}
        return self.spark.read.parquet(*map(self.path, newest.values())) if newest else None
