"""SQL functions for analysts who query the tables with ``spark.sql``:
registered as temporary SQL functions, so they compose inside SQL and run
as ordinary expressions (no Python at run time)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "tib_cost": ("bytes BIGINT, price DOUBLE", "DOUBLE",
                 "coalesce(bytes, 0) / 1099511627776.0 * price"),
    "norm_token": ("t STRING", "STRING", "nullif(upper(trim(t)), '')"),
    "strip_decorator": ("t STRING", "STRING", "regexp_replace(regexp_replace(t, '[$].*$', ''), '@.*$', '')"),
    "any_date_between": ("d ARRAY<DATE>, lo DATE, hi DATE", "BOOLEAN",
                         "coalesce(exists(d, x -> x BETWEEN lo AND hi), false)"),
}


def register_sql_functions(spark: SparkSession, names: list[str] | None = None) -> list[str]:
    """Create the temporary SQL functions (all, or ``names``)."""
    done = []
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        if names and name not in names:
            continue
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
        done.append(name)
    return done
