"""Global numbering and distribution ranks without a single-partition window.

``stable_row_ids`` range-partitions the rows on the ordering columns, sorts
and stores each partition, numbers the stored rows, and adds the row counts
of all earlier partitions.  The offset table has one row per partition, so it is
small and bounded by the partition count whatever the data size; the rows
themselves never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def stable_row_ids(df: DataFrame, order: Sequence[str], id_col: str = "row_id",
                   partitions: int | None = None) -> DataFrame:
    """Add zero-based ``id_col`` in ``order`` (ascending, must be total).

    The ids are 0..n-1 without gaps and do not depend on how the input is
    partitioned, because they equal each row's position in the total order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    # Range bounds are sampled anew whenever the shuffle runs, so counts and
    # numbers must come from the same stored partitions.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("__pid", F.shiftright(F.col("__mid"), 33))
              .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: a global window here is over a bounded table
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
    return out.withColumn(id_col, (F.col("__off") + F.col("__pos")).cast("bigint")) \
              .drop("__mid", "__pid", "__pos", "__off")


def distribution_ranks(df: DataFrame, value: str, tiebreak: str, n_tiles: int = 4,
                       prefix: str = "") -> DataFrame:
    """Percent rank, cumulative distribution and n-tile of ``value``.

    Same numbers as ``percent_rank``, ``cume_dist`` and ``ntile`` over one
    global window ordered by ``value`` (then ``tiebreak`` for the tiles), but
    computed from global positions and per-value aggregates.
    """
    pos = stable_row_ids(df, [value, tiebreak], "__p")
    per_value = pos.groupBy(value).agg(F.min("__p").alias("__first"),
                                       F.max("__p").alias("__last"))
    total = pos.agg(F.count(F.lit(1)).alias("__n"))
    out = pos.join(per_value, value).crossJoin(F.broadcast(total))
    n = F.col("__n")
    q = F.floor(n / n_tiles)
    r = n - q * n_tiles
    p = F.col("__p")
    big = r * (q + 1)
    tile = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(
        r + F.floor((p - big) / F.when(q > 0, q)) + 1)
    return (out
            .withColumn(prefix + "pct_rank", F.when(n > 1, F.col("__first") / (n - 1)).otherwise(F.lit(0.0)).cast("double"))
            .withColumn(prefix + "cume_dist", ((F.col("__last") + 1) / n).cast("double"))
            .withColumn(prefix + "quartile" if n_tiles == 4 else prefix + "tile", tile.cast("int"))
            .drop("__p", "__first", "__last", "__n"))


def top_k_per_group(df: DataFrame, part: Sequence[str], metric: str, k: int,
                    dense: bool = True, rank_col: str = "rank") -> DataFrame:
    """Rows whose (dense) rank by ``metric`` descending within ``part`` is <= k.

    Intended for already aggregated input (one row per entity), where every
    group is small; Spark plans the filter as a per-group limit.
    """
    w = Window.partitionBy(*part).orderBy(F.col(metric).desc())
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= k)


def nth_highest(df: DataFrame, part: Sequence[str], col: str, n: int, by_value: bool = True) -> DataFrame:
    """Rows holding the ``n``-th highest ``col`` within ``part``: by distinct
    value (``dense_rank``) or by position (``row_number``, ties broken by the
    remaining columns).  Spark turns the rank filter into a per-group limit
    before the shuffle."""
    order = [F.col(col).desc()] + ([] if by_value else [F.col(c) for c in df.columns if c != col])
    w = Window.partitionBy(*part).orderBy(*order)
    fn = F.dense_rank() if by_value else F.row_number()
    return df.withColumn("__r", fn.over(w)).where(F.col("__r") == n).drop("__r")


def swap_adjacent(df: DataFrame, part: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Swap ``col`` between rows 1-2, 3-4, ... in ``order`` within ``part``;
    an odd last row keeps its value."""
    w = Window.partitionBy(*part).orderBy(*order)
    rn = F.row_number().over(w)
    staged = df.withColumn("__rn", rn).withColumn("__next", F.lead(col).over(w)).withColumn("__prev", F.lag(col).over(w))
    swapped = F.when(F.col("__rn") % 2 == 1, F.coalesce(F.col("__next"), F.col(col))).otherwise(F.col("__prev"))
    return staged.withColumn(col, swapped).drop("__rn", "__next", "__prev")


def pivot_lists(df: DataFrame, category: str, value: str, categories: Sequence[str],
                ascending: bool = True) -> DataFrame:
    """One column per category holding its values sorted, aligned by rank:
    row k has the k-th value of every category (NULL where a category has
    fewer).  Input should be aggregated or small per category; the pivot
    values are given, so no extra job discovers them."""
    o = F.col(value).asc() if ascending else F.col(value).desc()
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(category).orderBy(o, value)))
    return ranked.groupBy("rank").pivot(category, list(categories)).agg(F.first(value)).orderBy("rank")
