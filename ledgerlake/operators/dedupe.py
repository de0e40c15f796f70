"""Keyed de-duplication and latest-row selection.

Rows are picked with ``max``/``min`` over a struct whose leading fields are
the ordering columns.  That is an ordinary aggregate with a map-side partial
step, so a key holding a large share of the rows is reduced on every mapper
before the shuffle instead of being sorted in one task, as a
``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(v) -> list:
    if v is None:
        return []
    if isinstance(v, (str, Column)):
        return [v]
    return list(v)


def _parse_order(order) -> list[tuple[str, bool]]:
    """Accept 'col', 'col desc', ('col', True) ... -> [(col, descending)]."""
    out = []
    for item in _as_list(order):
        if isinstance(item, tuple):
            out.append((item[0], bool(item[1])))
            continue
        parts = item.strip().split()
        desc = len(parts) > 1 and parts[1].lower() == "desc"
        out.append((parts[0], desc))
    return out


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order``.

    ``order`` columns must break ties among a key's rows for the result to be
    deterministic; add a unique column last when they do not.
    """
    keys = _as_list(keys)
    order = [o for o in _as_list(order)]
    payload = [c for c in df.columns if c not in keys]
    fields = [F.col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(c) for c in payload]
    agg = F.max if latest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__r"))
    return picked.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in payload]).select(*df.columns)


def deduplicate(df: DataFrame, keys=None, order=None) -> DataFrame:
    """First row per key under an ordering.

    ``keys`` and ``order`` may each be a string or a list.  With no keys the
    result is whole-row distinct.  Order items read ``'col'`` or ``'col desc'``;
    when every item has the same direction the pick is a partial aggregate,
    mixed directions fall back to a ``row_number`` window.
    """
    keys = _as_list(keys)
    if not keys:
        return df.distinct()
    parsed = _parse_order(order)
    if not parsed:
        return df.dropDuplicates(keys)
    directions = {d for _, d in parsed}
    if len(directions) == 1:
        descending = directions.pop()
        # first row under a descending order = greatest struct
        return pick_per_key(df, keys, [c for c, _ in parsed], latest=descending)
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc() if d else F.col(c).asc() for c, d in parsed])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
