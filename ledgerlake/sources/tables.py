"""Reading the warehouse tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base
folder.  Column pruning and filter pushdown reach the scan because callers
select and filter on the returned DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))
