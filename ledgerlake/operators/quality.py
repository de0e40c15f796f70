"""Data-quality checks that return (check, observed, expected, failed)
rows.  ``raise_on_failure`` turns a result into a hard stop for a
dependent build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a gating check fails."""


def check_row(name: str, observed: Column, expected: int, failed: Column | None = None) -> list[Column]:
    obs = observed.cast("bigint")
    return [F.lit(name).alias("check"), obs.alias("observed"), F.lit(expected).cast("bigint").alias("expected"),
            (failed if failed is not None else obs != F.lit(expected)).alias("failed")]


def raise_on_failure(result: DataFrame) -> DataFrame:
    """Collect the (small) check table and raise if any check failed."""
    bad = [r["check"] for r in result.where("failed").select("check").collect()]
    if bad:
        raise CheckFailed(f"checks failed: {', '.join(bad)}")
    return result


def rule_counts(df: DataFrame, rules: dict[str, Column], name_col: str = "rule") -> DataFrame:
    """One pass over ``df`` counting rows that fail each rule; returns
    (rule, failed_rows, total_rows, passed), one row per rule."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', __r{i}" for i, name in enumerate(rules))
    long = wide.selectExpr("__total", f"stack({len(rules)}, {stack}) as ({name_col}, failed_rows)")
    return long.select(name_col, F.col("failed_rows").cast("bigint"), F.col("__total").cast("bigint").alias("total_rows"),
                       (F.col("failed_rows") == 0).alias("passed"))
