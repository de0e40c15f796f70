"""Join operators Spark has no single strategy for: prioritised as-of
lookups, interval and band matches, hierarchy depth."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_date


def asof_best(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
              rank_fields: Sequence[str], payload: Sequence[str], out: str = "best") -> DataFrame:
    """For every left row, the best right row with the same keys and
    ``right_ts <= left_ts``; "best" is the greatest struct of ``rank_fields``
    (then ``payload``).  Adds struct column ``out`` (NULL when none).

    No pairs are formed.  Left and right rows are unioned per key and the
    running maximum of the right struct is carried along in time order:
    within each (key, UTC day) by a window, and across days by a running
    maximum of per-day maxima.  A key with a large share of the rows is
    therefore split by day rather than sorted in one task.  Right rows sort
    before left rows at equal instants, so equal stamps qualify.  Rows with
    a NULL key match nothing and stay out of the windows.
    """
    keys = list(keys)
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    unknown, left, right = left.where(~known), left.where(known), right.where(known)
    fields = [F.col(c) for c in list(rank_fields) + [p for p in payload if p not in rank_fields]]
    lcols = left.columns
    r = right.select(*keys, F.col(right_ts).alias("__ts"), F.lit(0).alias("__kind"),
                     F.struct(*fields).alias("__v"), F.lit(None).alias("__row"))
    l = left.select(*keys, F.col(left_ts).alias("__ts"), F.lit(1).alias("__kind"),
                    F.lit(None).cast(r.schema["__v"].dataType).alias("__v"),
                    F.struct(*[F.col(c) for c in lcols]).alias("__row"))
    r = r.withColumn("__row", F.lit(None).cast(l.schema["__row"].dataType))
    u = r.unionByName(l).withColumn("__day", utc_date("__ts"))
    w = Window.partitionBy(*keys, "__day").orderBy("__ts", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    running = u.withColumn("__run", F.max("__v").over(w)).where(F.col("__kind") == 1)
    daily = r.withColumn("__day", utc_date("__ts")).groupBy(*keys, "__day").agg(F.max("__v").alias("__dmax"))
    # days with left rows but no right rows need the carry from earlier days
    left_days = running.select(*keys, "__day").distinct()
    cal = left_days.join(daily.select(*keys, "__day", "__dmax"), [*keys, "__day"], "full_outer")
    wc = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    cal = cal.withColumn("__carry", F.max("__dmax").over(wc)).select(*keys, "__day", "__carry")
    j = running.join(cal, [*keys, "__day"], "left")
    best = F.greatest(F.col("__run"), F.col("__carry"))
    found = j.select(*[F.col(f"__row.{c}").alias(c) for c in lcols], best.alias(out))
    return found.unionByName(unknown.withColumn(out, F.lit(None).cast(found.schema[out].dataType)))


def join_interval(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], ts: Column,
                  start: str, end: str, how: str = "left") -> DataFrame:
    """Equi-join on ``on`` pairs plus ``start <= ts < end`` (NULL end open)."""
    cond = None
    for lf, rt in on:
        c = facts[lf] == dim[rt]
        cond = c if cond is None else cond & c
    cond = cond & (dim[start] <= ts) & (dim[end].isNull() | (ts < dim[end]))
    return facts.join(dim, cond, how)


def join_band(df: DataFrame, bands: DataFrame, value: Column, lo: str, hi: str,
              extra: Column | None = None, how: str = "left") -> DataFrame:
    """Rows matched to the band with ``lo <= value <= hi`` (inclusive)."""
    cond = (value >= bands[lo]) & (value <= bands[hi])
    if extra is not None:
        cond = cond & extra
    return df.join(bands, cond, how)


def without_recent(left: DataFrame, events: DataFrame, keys: Sequence[str], left_ts: str, event_ts: str,
                   hours: int, last: str) -> DataFrame:
    """Rows of ``left`` for which no event with the same keys happened within ``hours`` up to ``left_ts``, both ends
    included; ``last`` is the newest event before that, NULL if there is none.

    NOT EXISTS over a time range, without pairs of rows: events shrink to the first and last of each key and span of
    ``hours``, on every mapper, so a busy key costs one row per span.  The range always begins in one span and ends in
    the next, which makes the two instants enough.  NULL keys match nothing, nor do events without a time."""
    micros = hours * 3_600_000_000
    span = F.floor(F.unix_micros(event_ts) / F.lit(micros))
    spans = events.where(F.col(event_ts).isNotNull()).groupBy(*keys, span.alias("__span")).agg(F.min(event_ts).alias("__first"), F.max(event_ts).alias("__last"))
    known = [left[k] == spans[k] for k in keys] + [spans["__first"] <= left[left_ts]]
    j = left.join(spans, reduce(and_, known), "left").select(*[left[c] for c in left.columns], "__first", "__last")
    recent = F.unix_micros("__last") >= F.unix_micros(left_ts) - micros
    out = j.groupBy(*left.columns).agg(F.max(F.coalesce(recent, F.lit(False))).alias("__recent"), F.max("__last").alias(last))
    return out.where(~F.col("__recent")).drop("__recent")


class HierarchyError(RuntimeError):
    """A cycle or the depth limit was met while levelling a hierarchy."""


def hierarchy_levels(edges: DataFrame, node: str, parent: str, max_depth: int = 100) -> DataFrame:
    """Depth of every node, the root (NULL parent) at level 1.

    Levels spread one generation per round as a join of the frontier with
    the edges; each round's result is checkpointed so lineage stays short.
    Nodes below a parent that is no node itself get NULL.  Raises
    ``HierarchyError`` on a cycle, whether a root leads to it or not, and
    when the depth limit is reached with nodes still being levelled.
    """
    e = edges.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    orphans = e.where(F.col("p").isNotNull()).join(e.select(F.col("n").alias("p")), "p", "left_anti")
    frontier = e.where(F.col("p").isNull()).select("n", F.lit(1).alias("level")).unionByName(
        orphans.select("n", F.lit(None).cast("int").alias("level")))
    done = frontier
    depth = 1
    while True:
        nxt = e.join(frontier.select(F.col("n").alias("p"), "level"), "p") \
               .select("n", (F.col("level") + 1).alias("level"))
        nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        depth += 1
        if depth > max_depth:
            raise HierarchyError(f"depth limit {max_depth} reached")
        if not nxt.join(done, "n", "left_semi").isEmpty():
            raise HierarchyError("cycle: a node was reached twice")
        done = done.unionByName(nxt).checkpoint()
        frontier = nxt
    if not e.join(done, "n", "left_anti").isEmpty():
        raise HierarchyError("cycle: some nodes lead neither to a root nor to a missing parent")
    return e.join(done, "n", "left").select(F.col("n").alias(node), F.col("p").alias(parent), "level")


def join_self_compare(nodes: DataFrame, edges: DataFrame, node: str, link: str, value: str,
                      threshold: float | None = None) -> DataFrame:
    """Nodes whose ``value`` beats their linked node's (``edges`` maps
    ``node`` to ``link``); a node without a link qualifies when its value is
    above ``threshold`` (never, when no threshold is given)."""
    other = nodes.select(F.col(node).alias("__o"), F.col(value).alias("__ov"))
    j = nodes.join(edges.select(node, link), node, "left").join(other, F.col(link) == F.col("__o"), "left")
    beats = F.col(value) > F.col("__ov")
    alone = F.col("__o").isNull() & (F.lit(False) if threshold is None else F.col(value) > F.lit(threshold))
    return j.where(F.coalesce(beats, F.lit(False)) | alone).select(*nodes.columns)


def parents_in_box(parents: DataFrame, points: str, lat_lo: float, lat_hi: float, lon_lo: float,
                   lon_hi: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Parent rows with at least one point of their ``points`` array
    (structs with ``lat`` and ``lon``) inside the rectangle, bounds
    inclusive, plus ``points_inside``.  Planar test per row: no explode,
    no join, no shuffle."""
    def inside(p: Column) -> Column:
        return p[lat].between(lat_lo, lat_hi) & p[lon].between(lon_lo, lon_hi)
    return parents.where(F.coalesce(F.exists(points, inside), F.lit(False))) \
                  .withColumn("points_inside", F.size(F.filter(points, inside)))
