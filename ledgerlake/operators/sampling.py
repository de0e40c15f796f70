"""Sampling: repeatable hash samples, Bernoulli row samples and exact-N
random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import portable_hash


def hash_sample(df: DataFrame, key: str, pct: int, bucket_col: str = "bucket") -> DataFrame:
    """Rows whose ``portable_hash(key) mod 100`` is below ``pct``.  The same
    rows are chosen on every run, partitioning and engine."""
    b = F.pmod(portable_hash(key), F.lit(100)).cast("int")
    return df.withColumn(bucket_col, b).where(F.col(bucket_col) < pct)


def random_sample(df: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_n(df: DataFrame, key: str, n: int, seed: int = 17) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` distinct keys chosen uniformly.

    Each key gets a seeded hash as its random priority; the ``n`` smallest
    priorities win.  ``orderBy().limit(n)`` runs as a per-partition top-n
    followed by one merge of at most n rows per partition.
    """
    keyed = df.dropDuplicates([key])
    prio = F.xxhash64(F.col(key), F.lit(seed))
    return keyed.withColumn("__prio", prio).orderBy("__prio", key).limit(n).drop("__prio")
