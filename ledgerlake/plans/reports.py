"""Flattening of landed analytics report responses whose dimensions and
metrics arrive as positional arrays next to header lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("dimensionHeaders", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("metricHeaders", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                             T.StructField("type", T.StringType())]))),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimensionValues", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
        T.StructField("metricValues", T.ArrayType(T.StructType([T.StructField("value", T.StringType())])))]))),
])


def flatten_report(df: DataFrame, col: str, dimensions: list[str], metrics: dict[str, str],
                   keep: list[str] = ()) -> DataFrame:
    """One row per report row with a named column per dimension (text) and
    metric (cast to the given type).  Positions come from each response's
    own header list, so responses may order their columns differently; a
    header missing from a response gives NULL."""
    parsed = df.select(*keep, F.from_json(F.col(col), REPORT_SCHEMA).alias("__r"))
    dim_names = F.transform("__r.dimensionHeaders", lambda h: h["name"])
    met_names = F.transform("__r.metricHeaders", lambda h: h["name"])
    rows = parsed.select(*keep, dim_names.alias("__dn"), met_names.alias("__mn"), F.explode("__r.rows").alias("__row"))
    out = [F.col(k) for k in keep]
    for d in dimensions:
        pos = F.array_position("__dn", F.lit(d)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at("__row.dimensionValues", pos)["value"]).alias(d))
    for m, typ in metrics.items():
        pos = F.array_position("__mn", F.lit(m)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at("__row.metricValues", pos)["value"]).cast(typ).alias(m))
    return rows.select(*out)
