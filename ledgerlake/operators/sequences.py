"""Operators over ordered rows per entity: islands, adjacent pairs,
running comparisons and capacity batches."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_islands(df: DataFrame, key: str, day: str, min_days: int = 1) -> DataFrame:
    """Maximal runs of consecutive dates per key: (key, start, end, days).

    Input rows are first reduced to distinct (key, day), so a key's window
    holds at most one row per calendar day however many events it has.
    """
    d = df.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(day)
    g = d.withColumn("__grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    out = g.groupBy(key, "__grp").agg(F.min(day).alias("start"), F.max(day).alias("end"),
                                      F.count(F.lit(1)).cast("int").alias("days"))
    return out.where(F.col("days") >= min_days).drop("__grp")


def adjacent_pairs(df: DataFrame, key: str, day: str, order: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """Each row with the row that follows it per ``key`` in ``order``.

    ``day`` must be non-decreasing along ``order``.  Windows are per
    (key, day); the successor of a day's last row is the first row of the
    key's next active day, found over per-day aggregates.  A hot key is thus
    split by day instead of being sorted in one task.  Output columns:
    ``key`` plus ``carry`` and ``next_<c>`` for every carried column.
    """
    fields = list(order) + [c for c in carry if c not in order]
    w = Window.partitionBy(key, day).orderBy(*order)
    within = df.select(key, day, *fields)
    for c in carry:
        within = within.withColumn(f"next_{c}", F.lead(c).over(w))
    within = within.withColumn("__has_next", F.lead(F.lit(1)).over(w).isNotNull())
    in_day = within.where("__has_next").select(key, *carry, *[f"next_{c}" for c in carry])
    st = F.struct(*[F.col(c) for c in fields])
    days = df.groupBy(key, day).agg(F.min(st).alias("__first"), F.max(st).alias("__last"))
    wd = Window.partitionBy(key).orderBy(day)
    days = days.withColumn("__next_first", F.lead("__first").over(wd)).where(F.col("__next_first").isNotNull())
    across = days.select(key, *[F.col(f"__last.{c}").alias(c) for c in carry],
                         *[F.col(f"__next_first.{c}").alias(f"next_{c}") for c in carry])
    return in_day.unionByName(across)


def capacity_batches(df: DataFrame, key: str, order: Sequence[str], weight: str,
                     item: str, cap: int, chunk_rows: int = 200_000) -> DataFrame:
    """Pack items per key, in ``order``, into batches whose weight stays
    within ``cap``; an item that would push a non-empty batch above the cap
    starts the next batch (so an item heavier than the cap sits alone).
    Returns (key, batch_no, jobs, weight, last_item).

    The fill rule is a sequential fold, computed exactly without sending a
    key's items to one task.  Items are numbered globally and cut into chunks
    of ``chunk_rows``.  The fold state is the open batch's weight, clamped
    at cap + 1, or "empty": ``cap + 3`` states.  (1) Each chunk computes, for
    every possible incoming state, its outgoing state and how many batches it
    starts.  (2) Per key, these small transfer tables are chained in chunk
    order to find each chunk's true incoming state and batch offset.  (3)
    Each chunk replays its items from that state and emits partial batch
    totals, which a final aggregate merges across chunk borders.
    """
    import numpy as np

    from ledgerlake.operators.ranking import stable_row_ids

    n_states = cap + 3  # 0 = empty, 1 + s for s in 0..cap+1
    key_type = df.schema[key].dataType
    item_type = df.schema[item].dataType
    cols = list(dict.fromkeys([key, *order, item]))
    base = df.select(*cols, F.col(weight).cast("bigint").alias("__w"))
    pos = stable_row_ids(base, [key, *order], "__gpos").withColumn(
        "__chunk", F.floor(F.col("__gpos") / chunk_rows).cast("bigint"))

    def step(state, w):
        """Vectorised transition of many states by one item of weight w."""
        w = min(int(w), cap + 1)
        s = state - 1
        boundary = (state > 0) & (s + w > cap)
        nxt = np.where(boundary | (state == 0), w + 1, s + w + 1)
        return nxt, boundary

    transfer_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("__chunk", T.LongType()),
        T.StructField("__out", T.ArrayType(T.IntegerType())), T.StructField("__starts", T.ArrayType(T.IntegerType()))])

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__gpos")
        state = np.arange(n_states, dtype=np.int64)
        starts = np.zeros(n_states, dtype=np.int64)
        for w in pdf["__w"].fillna(0).tolist():
            state, b = step(state, w)
            starts += b
        return pd.DataFrame({key: [pdf[key].iloc[0]], "__chunk": [int(pdf["__chunk"].iloc[0])],
                             "__out": [state.astype(int).tolist()], "__starts": [starts.astype(int).tolist()]})

    tables = pos.select(key, "__chunk", "__gpos", "__w").groupBy(key, "__chunk").applyInPandas(transfer, transfer_schema)

    entry_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("__chunk", T.LongType()),
        T.StructField("__in", T.IntegerType()), T.StructField("__offset", T.LongType())])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        # one row per chunk of this key: bounded by items / chunk_rows
        pdf = pdf.sort_values("__chunk")
        state, offset, rows = 0, 0, []
        for chunk, out, st in zip(pdf["__chunk"], pdf["__out"], pdf["__starts"]):
            rows.append((chunk, state, offset))
            offset += int(st[state])
            state = int(out[state])
        return pd.DataFrame({key: pdf[key].iloc[0], "__chunk": [r[0] for r in rows],
                             "__in": [r[1] for r in rows], "__offset": [r[2] for r in rows]})

    entries = tables.groupBy(key).applyInPandas(chain, entry_schema)

    part_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("batch_no", T.LongType()), T.StructField("jobs", T.LongType()),
        T.StructField("weight", T.LongType()), T.StructField("__last_pos", T.LongType()),
        T.StructField("last_item", item_type)])

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__gpos")
        state = int(pdf["__in"].iloc[0])
        batch = int(pdf["__offset"].iloc[0]) + 1
        out, cur = [], None
        for w, p, it in zip(pdf["__w"].fillna(0).tolist(), pdf["__gpos"].tolist(), pdf[item].tolist()):
            nxt, b = step(np.array([state]), w)
            if b[0]:
                batch += 1
            state = int(nxt[0])
            if cur is None or cur[0] != batch:
                if cur is not None:
                    out.append(cur)
                cur = [batch, 0, 0, p, it]
            cur[1] += 1
            cur[2] += int(w)
            cur[3], cur[4] = p, it
        if cur is not None:
            out.append(cur)
        res = pd.DataFrame(out, columns=["batch_no", "jobs", "weight", "__last_pos", "last_item"])
        res.insert(0, key, pdf[key].iloc[0])
        return res

    parts = pos.join(entries, [key, "__chunk"]).select(key, "__chunk", "__gpos", "__w", item, "__in", "__offset") \
        .groupBy(key, "__chunk").applyInPandas(replay, part_schema)
    return parts.groupBy(key, "batch_no").agg(
        F.sum("jobs").alias("jobs"), F.sum("weight").alias("weight"),
        F.max_by("last_item", "__last_pos").alias("last_item")).select(
        key, F.col("batch_no").cast("int"), "jobs", "weight", "last_item")


def process_durations(df: DataFrame, group: Sequence[str], run: str, ts: str, state: str,
                      start_state: str, end_state: str) -> DataFrame:
    """Mean time from a run's first ``start_state`` row to its first
    ``end_state`` row, per group; runs missing either end are dropped.
    Two conditional aggregates per run, then an average per group."""
    per_run = df.groupBy(*group, run).agg(
        F.min(F.when(F.col(state) == start_state, F.col(ts))).alias("__start"),
        F.min(F.when(F.col(state) == end_state, F.col(ts))).alias("__end"))
    done = per_run.where(F.col("__start").isNotNull() & F.col("__end").isNotNull())
    secs = (F.unix_micros("__end") - F.unix_micros("__start")) / F.lit(1_000_000.0)
    return done.groupBy(*group).agg(F.count(F.lit(1)).alias("runs"), F.avg(secs).alias("mean_seconds"))


def with_neighbor(df: DataFrame, key: str, bucket: str, order: Sequence[str], carry: Sequence[str],
                  direction: str = "previous") -> DataFrame:
    """Every row with the ``carry`` columns of the row before it
    (``direction='previous'``, columns ``prev_<c>``) or after it
    (``'next'``, columns ``next_<c>``) per ``key`` in ``order``, plus
    ``has_<prev|next>``.

    ``bucket`` (for example the UTC day) must be non-decreasing along
    ``order``.  A window per (key, bucket) serves rows inside a bucket;
    the edge row of a bucket takes its neighbour from a small per-bucket
    table (last or first row of the adjacent non-empty bucket).  Both sides
    are partitioned by (key, bucket), so a key with a large share of the
    rows is spread over its buckets and the big side shuffles once.
    """
    prev = direction == "previous"
    p = "prev" if prev else "next"
    fields = list(dict.fromkeys([*order, *carry]))
    w = Window.partitionBy(key, bucket).orderBy(*order)
    fn = F.lag if prev else F.lead
    out = df
    for c in carry:
        out = out.withColumn(f"__n_{c}", fn(c).over(w))
    out = out.withColumn("__edge", fn(F.lit(1)).over(w).isNull())
    st = F.struct(*[F.col(c) for c in fields])
    per_bucket = df.groupBy(key, bucket).agg(F.max(st).alias("__last"), F.min(st).alias("__first"))
    wb = Window.partitionBy(key).orderBy(bucket)
    nb = F.lag("__last").over(wb) if prev else F.lead("__first").over(wb)
    per_bucket = per_bucket.select(key, bucket, nb.alias("__nb"))
    out = out.join(per_bucket, [key, bucket], "left")
    for c in carry:
        out = out.withColumn(f"{p}_{c}", F.when(F.col("__edge"), F.col(f"__nb.{c}")).otherwise(F.col(f"__n_{c}")))
    has = F.when(F.col("__edge"), F.col("__nb").isNotNull()).otherwise(F.lit(True))
    return out.withColumn(f"has_{p}", has).drop("__edge", "__nb", *[f"__n_{c}" for c in carry])
