"""Table mutation as functions that return the next table state.

Plain Parquet tables cannot be updated in place, so every operator here
returns the complete next state; a sink writes it to a new version (see
``ledgerlake.sinks.versioned``) and readers move to it afterwards.  NULL keys
never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedupe import pick_per_key


def _keys_match(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert: source rows replace matching target rows, new keys are
    inserted, nothing is deleted.  A union with an anti join, so no full
    outer join is needed."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return source.select(*target.columns).unionByName(kept)


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          clauses: Sequence[tuple[str, Column | None]]) -> DataFrame:
    """Ordered MERGE clauses; the first clause whose condition holds wins.

    Each clause is ``(kind, condition)`` with kind one of
    ``'matched_delete'``, ``'matched_update'``, ``'insert'``.  Conditions refer
    to target columns as ``t.col`` and source columns as ``s.col``; ``None``
    means always.  Updates and inserts take the whole source row.  Rows that
    no clause touches keep their target value (or stay absent).
    """
    cols = target.columns
    t = target.withColumn("__tp", F.lit(True)).alias("t")
    s = source.withColumn("__sp", F.lit(True)).alias("s")
    joined = t.join(s, _keys_match(keys), "full_outer")
    t_present = F.col("t.__tp").isNotNull()
    s_present = F.col("s.__sp").isNotNull()
    action = None
    for kind, cond in clauses:
        base = (t_present & s_present) if kind.startswith("matched") else (~t_present & s_present)
        test = base if cond is None else base & F.coalesce(cond, F.lit(False))
        label = {"matched_delete": "delete", "matched_update": "update", "insert": "insert"}[kind]
        action = F.when(test, F.lit(label)) if action is None else action.when(test, F.lit(label))
    action = action.otherwise(F.when(t_present, F.lit("keep")).otherwise(F.lit("none")))
    staged = joined.withColumn("__action", action)
    out = staged.where(F.col("__action").isin("update", "insert", "keep")).select(
        *[F.when(F.col("__action") == "keep", F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in cols])
    return out


def _high_water_mark(target: DataFrame, ts: str) -> DataFrame:
    return target.agg(F.max(ts).alias("__mark"))


def cdc_apply(target: DataFrame, log: DataFrame, keys: Sequence[str], ts: str, seq: str,
              flag: str = "operation_flag", strict: bool = False,
              deleted: str = "is_deleted") -> DataFrame:
    """Apply a change log to a table after the table's high-water mark.

    The mark is the greatest ``ts`` in the target; it is a one-row aggregate
    joined to the log, so the log filter runs on the executors.  The source is
    the latest change per key by (``ts``, ``seq``) among rows at (or, when
    ``strict``, strictly after) the mark.

    Default rules: an unmatched non-'D' change inserts (NULL counts as 'I');
    a matched 'D' deletes; a matched 'U' replaces the row; a matched 'I' or
    NULL leaves the row.  Strict rules: insert only 'I', update only 'U',
    delete only 'D' with ``deleted`` true.
    """
    mark = F.broadcast(_high_water_mark(target, ts))
    windowed = log.crossJoin(mark).where(
        F.col("__mark").isNull() | (F.col(ts) > F.col("__mark") if strict else F.col(ts) >= F.col("__mark"))
    ).drop("__mark")
    source = pick_per_key(windowed, keys, [ts, seq], latest=True)
    f = F.col(f"s.{flag}")
    if strict:
        clauses = [
            ("matched_delete", (f == "D") & F.col(f"s.{deleted}")),
            ("matched_update", f == "U"),
            ("insert", f == "I"),
        ]
    else:
        clauses = [
            ("matched_delete", f == "D"),
            ("matched_update", f == "U"),
            ("insert", F.coalesce(f, F.lit("I")) != "D"),
        ]
    return merge(target, source.select(*target.columns), keys, clauses)


def change_set(base: DataFrame, current: DataFrame, keys: Sequence[str],
               tracked: Sequence[str]) -> DataFrame:
    """Current rows whose key is new or whose tracked columns differ
    (NULL-safe) from the base row.  Taken before any merge."""
    b = base.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in tracked]).withColumn("__in_base", F.lit(True))
    j = current.join(b, list(keys), "left")
    differs = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"__b_{c}"))
        differs = d if differs is None else differs | d
    out = j.where(F.col("__in_base").isNull() | differs)
    return out.withColumn("action", F.when(F.col("__in_base").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))) \
              .drop("__in_base", *[f"__b_{c}" for c in tracked])


def merge_changed(base: DataFrame, current: DataFrame, keys: Sequence[str],
                  tracked: Sequence[str]) -> DataFrame:
    """Insert new keys and update rows only when tracked columns changed.

    Returns the merged table with an ``action`` column: 'inserted',
    'updated' or 'unchanged'.  Merging the same current state again reports
    every row unchanged.
    """
    changes = change_set(base, current, keys, tracked)
    untouched = base.join(changes.select(*keys), list(keys), "left_anti") \
                    .withColumn("action", F.lit("unchanged"))
    return changes.select(*base.columns, "action").unionByName(untouched)


def append_history(base: DataFrame, current: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   recorded_on: Column, stamp_col: str = "recorded_on") -> DataFrame:
    """Rows to append to a type-4 history table: the change set of
    ``current`` against ``base`` (taken before any merge), stamped with
    ``recorded_on``.  Appending them never rewrites earlier history rows."""
    changes = change_set(base, current, keys, tracked).drop("action")
    return changes.withColumn(stamp_col, recorded_on)


def merge_nested(target: DataFrame, delta: DataFrame, key: str, arr: str) -> DataFrame:
    """Merge child arrays: insert new parents, append unseen children in
    delta order, and let a NULL or empty delta list change nothing."""
    # presence markers, because the arrays themselves may be NULL
    t = target.select(key, F.col(arr).alias("__t"), F.lit(True).alias("__tm"))
    d = delta.select(key, F.col(arr).alias("__d"), F.lit(True).alias("__dm"))
    j = t.join(d, key, "full_outer")
    base = F.coalesce(F.col("__t"), F.array().cast(target.schema[arr].dataType))
    appended = F.concat(base, F.array_distinct(F.filter(F.col("__d"), lambda x: ~F.array_contains(base, x))))
    merged = (F.when(F.col("__tm").isNull(), F.col("__d"))
              .when(F.col("__dm").isNull() | F.col("__d").isNull() | (F.size("__d") == 0), F.col("__t"))
              .otherwise(appended))
    return j.select(key, merged.alias(arr))


def merge_children(target: DataFrame, delta: DataFrame, key: str, arr: str, child_key: str) -> DataFrame:
    """Merge arrays of structs child by child: a delta child replaces the target's child of the same ``child_key``, which
    leads the struct, others are appended, and new parents are inserted.

    ``updated`` and ``appended`` count the children replaced and added.  A child's key occurs once per parent; the
    result lists children by it."""
    t = target.select(key, F.col(arr).alias("__t"))
    d = delta.select(key, F.col(arr).alias("__d"))
    none = F.array().cast(target.schema[arr].dataType)
    j = t.join(d, key, "full_outer").select(key, F.coalesce("__t", none).alias("__t"), F.coalesce("__d", none).alias("__d"))
    replaced = F.transform("__d", lambda child: child[child_key])
    j = j.withColumn("__kept", F.filter("__t", lambda child: ~F.array_contains(replaced, child[child_key])))
    updated = F.size("__t") - F.size("__kept")
    return j.select(key, F.array_sort(F.concat("__kept", "__d")).alias(arr), updated.alias("updated"), (F.size("__d") - updated).alias("appended"))


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: dict[str, Column], flag_col: str | None = None) -> DataFrame:
    """UPDATE ... FROM: overwrite columns of matched target rows; never
    inserts.  ``assignments`` map target columns to expressions over
    ``t.*`` and ``s.*``; each expression should return NULL to mean "keep"."""
    s = source.alias("s")
    j = target.alias("t").join(s, _keys_match(keys), "left")
    cols = []
    changed = F.lit(False)
    for c in target.columns:
        if c in assignments:
            new = assignments[c]
            cols.append(F.coalesce(new, F.col(f"t.{c}")).alias(c))
            changed = changed | new.isNotNull()
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    if flag_col:
        cols.append(changed.alias(flag_col))
    return j.select(*cols)


def delete_rows(target: DataFrame, predicate: Column | None = None,
                key_rows: DataFrame | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """DELETE by predicate and/or key set.  A NULL predicate keeps the row."""
    out = target
    if predicate is not None:
        out = out.where(~F.coalesce(predicate, F.lit(False)))
    if key_rows is not None:
        out = out.join(key_rows.select(*keys).distinct(), list(keys), "left_anti")
    return out
