"""Physical layout helpers: partition row counts, salted rebalancing and
schema-driven type conforming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_skew(df: DataFrame) -> DataFrame:
    """Rows per physical partition, largest first: (partition, rows)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows")) \
             .orderBy(F.col("rows").desc())


def rebalance(df: DataFrame, n: int, keys: Sequence[str] = (), salt: int = 0) -> DataFrame:
    """Even out partitions: hash by ``keys`` (plus a salt of ``salt``
    buckets, which spreads a hot key over that many partitions), or
    round-robin when no keys are given."""
    if not keys:
        return df.repartition(n)
    if salt > 1:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
        return salted.repartition(n, *keys, "__salt").drop("__salt")
    return df.repartition(n, *keys)


def conform_types(df: DataFrame, tz: str | None = None) -> DataFrame:
    """Schema-driven clean-up: strings get '' for NULL, integral numbers 0,
    fractional numbers 0.0; timestamps are shown as wall-clock time in
    ``tz`` when given.  Nested and other types pass through."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.TimestampType) and tz:
            c = F.convert_timezone(F.lit("UTC"), F.lit(tz), c.cast("timestamp_ntz"))
        out.append(c.alias(f.name))
    return df.select(*out)
