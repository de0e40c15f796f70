"""History and time travel rebuilt from a change log.

The log holds one row per change with a stamp, a sequence that breaks stamp
ties and an I/U/D flag.  All functions take the log already freed of exact
repeats (``log.distinct()``) unless they say otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedupe import pick_per_key


def state_as_of(log: DataFrame, keys: Sequence[str], ts: str, seq: str, at: Column,
                flag: str = "operation_flag") -> DataFrame:
    """Table contents at instant ``at``: the latest change per key at or
    before it, dropped when that change is a delete (NULL flags are live)."""
    latest = pick_per_key(log.where(F.col(ts) <= at), keys, [ts, seq], latest=True)
    return latest.where(F.coalesce(F.col(flag), F.lit("I")) != "D")


def appends_between(log: DataFrame, ts: str, start: Column, end: Column,
                    flag: str = "operation_flag") -> DataFrame:
    """Rows as first inserted in [start, end); later updates and deletes do
    not alter them."""
    return log.where((F.col(flag) == "I") & (F.col(ts) >= start) & (F.col(ts) < end)) \
              .withColumn("change_type", F.lit("INSERT")).withColumn("change_time", F.col(ts))


def scd2(log: DataFrame, keys: Sequence[str], ts: str, seq: str, tracked: Sequence[str],
         flag: str = "operation_flag") -> DataFrame:
    """Type-2 history: one row per version with valid_from, from_seq,
    valid_to and is_current.

    A 'D' row closes the open version.  Any other row opens a version when
    none is open or when a tracked value differs (NULL-safe) from the open
    version.  Comparing with the immediately preceding row is enough: that
    row either is a delete (nothing open) or carries the open version's
    values.  Predecessors and successors come from ``adjacent_pairs``, which
    splits each key's history by UTC day, so one key with a large share of
    the changes is not sorted in a single task.  ``seq`` must be unique.
    """
    from ledgerlake.functions.columns import utc_date
    from ledgerlake.operators.sequences import with_neighbor
    keys = list(keys)
    key = keys[0] if len(keys) == 1 else "__key"
    rows = log if len(keys) == 1 else log.withColumn("__key", F.struct(*keys))
    rows = rows.withColumn("__d", F.coalesce(F.col(flag) == "D", F.lit(False))).withColumn("__day", utc_date(ts))
    rows = with_neighbor(rows, key, "__day", [ts, seq], ["__d", *tracked], "previous")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    opens = (~F.col("__d")) & (~F.col("has_prev") | F.col("prev___d") | differs)
    extra = [c for c in keys if c != key]
    events = rows.withColumn("__opens", opens).where(F.col("__opens") | F.col("__d")) \
        .select(key, *extra, ts, seq, "__d", "__day", "__opens", *tracked)
    versions = with_neighbor(events, key, "__day", [ts, seq], [ts], "next").where("__opens")
    return versions.select(
        *keys, F.col(ts).alias("valid_from"), F.col(seq).alias("from_seq"), F.col(f"next_{ts}").alias("valid_to"),
        F.col(f"next_{ts}").isNull().alias("is_current"), *tracked)


def scd3(log: DataFrame, keys: Sequence[str], ts: str, seq: str, col: str,
         flag: str = "operation_flag") -> DataFrame:
    """Type-3 history of one column: current value, previous different value
    and the stamp where the final unchanged run began.

    Built from three aggregates per key instead of a window, so a key with
    a long history is reduced map-side.
    """
    rows = log.where((F.coalesce(F.col(flag), F.lit("I")) != "D") & F.col(col).isNotNull())
    cur = rows.groupBy(*keys).agg(F.max(F.struct(ts, seq, col)).alias("__c")) \
              .select(*keys, F.col(f"__c.{col}").alias("current_value"))
    j = rows.join(cur, list(keys))
    prev = j.where(F.col(col) != F.col("current_value")).groupBy(*keys).agg(
        F.max(F.struct(ts, seq, col)).alias("__p"))
    j2 = j.join(prev, list(keys), "left")
    after_prev = F.col("__p").isNull() | (F.struct(ts, seq) > F.struct(F.col(f"__p.{ts}"), F.col(f"__p.{seq}")))
    since = j2.where(after_prev).groupBy(*keys).agg(F.min(ts).alias("changed_at"))
    return cur.join(prev, list(keys), "left").join(since, list(keys), "left").select(
        *keys, "current_value", F.col(f"__p.{col}").alias("previous_value"), "changed_at")


def changed_chunks(old: DataFrame, new: DataFrame, key: str, size: int,
                   compare: Sequence[str]) -> DataFrame:
    """Per key-ordered chunk of ``size`` rows: row counts, key ranges and a
    changed flag, so only differing chunks need recopying.

    Rows are numbered 1..n by ``key`` with ``stable_row_ids`` (no global
    window).  A chunk is unchanged when both sides hold exactly the same rows:
    equal counts and equal order-independent checksums (sum and xor of a
    64-bit row hash), plus a full comparison of the rows in candidate chunks.
    """
    from ledgerlake.operators.ranking import stable_row_ids

    def chunked(df: DataFrame, side: str) -> DataFrame:
        numbered = stable_row_ids(df, [key], "__rn")
        return numbered.withColumn("chunk_no", (F.floor(F.col("__rn") / size) + 1).cast("bigint")) \
                       .withColumn("__h", F.xxhash64(*[F.col(c) for c in compare])) \
                       .drop("__rn")

    o = chunked(old, "old")
    n = chunked(new, "new")
    def summary(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("chunk_no").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"),
            F.min(key).alias(f"{side}_min_key"), F.max(key).alias(f"{side}_max_key"),
            F.bit_xor("__h").alias(f"{side}_xor"), F.sum(F.col("__h").cast("decimal(38,0)")).alias(f"{side}_sum"))
    so, sn = summary(o, "old"), summary(n, "new")
    # rows present on one side only, per chunk: exact check independent of hashes
    ro = o.select("chunk_no", *compare)
    rn = n.select("chunk_no", *compare)
    diff = ro.exceptAll(rn).union(rn.exceptAll(ro)).select("chunk_no").distinct() \
             .withColumn("__diff", F.lit(True))
    out = so.join(sn, "chunk_no", "full_outer").join(diff, "chunk_no", "left")
    changed = (F.coalesce(F.col("__diff"), F.lit(False))
               | (F.coalesce(F.col("old_rows"), F.lit(0)) != F.coalesce(F.col("new_rows"), F.lit(0))))
    return out.select(
        "chunk_no",
        F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        "old_min_key", "old_max_key", "new_min_key", "new_max_key",
        changed.alias("changed"),
        F.col("old_xor").alias("old_checksum"), F.col("new_xor").alias("new_checksum"))
