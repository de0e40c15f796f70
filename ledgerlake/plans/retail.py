"""Relational analytics over the retail star schema (customer, orders,
lineitem, supplier, nation): cohorts, correlated comparisons, relational
division, ranked leaders and one-pass extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.joins import hierarchy_levels
from ledgerlake.operators.quality import CheckFailed
from ledgerlake.operators.ranking import top_k_per_group
from ledgerlake.session import work_dir
from ledgerlake.sinks.files import export_buckets
from ledgerlake.sources.files import file_inventory, read_delimited
from ledgerlake.sources.tables import read_table


def monthly_order_cohorts(spark: SparkSession, base: str, months: int = 6) -> DataFrame:
    """Customers by first order month, with how many ordered again in each
    of the next ``months`` months."""
    o = read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull()).select(
        "o_custkey", F.trunc(F.to_date("o_orderdate"), "month").alias("m")).where(F.col("m").isNotNull())
    first = o.groupBy("o_custkey").agg(F.min("m").alias("cohort_month"))
    offset = ((F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")).alias("k")
    active = o.join(first, "o_custkey").select("o_custkey", "cohort_month", offset).where(
        F.col("k").between(1, months)).distinct()
    counts = active.groupBy("cohort_month").pivot("k", list(range(1, months + 1))).agg(F.count(F.lit(1)))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = sizes.join(counts, "cohort_month", "left")
    return out.select("cohort_month", "cohort_size",
                      *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"m{k}") for k in range(1, months + 1)])


def above_nation_average(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose total order value exceeds their nation's average."""
    c = read_table(spark, base, "customer").select("c_custkey", "c_nationkey")
    o = read_table(spark, base, "orders").groupBy("o_custkey").agg(F.sum("o_totalprice").alias("total"))
    t = c.join(o, c["c_custkey"] == o["o_custkey"]).drop("o_custkey")
    avg = t.groupBy("c_nationkey").agg(F.avg("total").alias("nation_avg"))
    j = t.join(avg, t["c_nationkey"].eqNullSafe(avg["c_nationkey"])).drop(avg["c_nationkey"])
    return j.where(F.col("total") > F.col("nation_avg")).select("c_custkey", "c_nationkey", "total", "nation_avg")


def customers_every_month(spark: SparkSession, base: str, year: int = 1996) -> DataFrame:
    """Customers who ordered in every month of ``year`` (relational division)."""
    o = read_table(spark, base, "orders").where(
        (F.col("o_orderdate") >= F.lit(f"{year}-01-01").cast("date")) & (F.col("o_orderdate") < F.lit(f"{year + 1}-01-01").cast("date")))
    g = o.groupBy("o_custkey").agg(F.count_distinct(F.month("o_orderdate")).alias("__m"),
                                   F.count(F.lit(1)).alias(f"orders_{year}"))
    return g.where(F.col("__m") == 12).drop("__m")


def top_suppliers_per_nation(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ``k`` suppliers by revenue per nation, ties kept (dense rank)."""
    li = read_table(spark, base, "lineitem")
    rev = li.groupBy("l_suppkey").agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    s = read_table(spark, base, "supplier").join(rev, F.col("s_suppkey") == F.col("l_suppkey"))
    n = read_table(spark, base, "nation")
    s = s.join(n, F.col("s_nationkey") == F.col("n_nationkey"))
    return top_k_per_group(s, ["n_name"], "revenue", k).select("n_name", "s_suppkey", "s_name", "revenue", "rank")


def order_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Highest and lowest order value per customer with the month of each,
    in one aggregation pass (ties: earliest date, then least order key)."""
    o = read_table(spark, base, "orders").select(
        "o_custkey", "o_totalprice", "o_orderdate", "o_orderkey", F.trunc(F.to_date("o_orderdate"), "month").alias("m"))
    neg_date = -F.unix_micros(F.to_timestamp("o_orderdate"))
    priced = F.col("o_totalprice").isNotNull()
    hi = F.max(F.when(priced, F.struct(F.col("o_totalprice"), neg_date.alias("d"), (-F.col("o_orderkey")).alias("k"), F.col("m"))))
    lo = F.min(F.when(priced, F.struct(F.col("o_totalprice"), F.unix_micros(F.to_timestamp("o_orderdate")).alias("d"),
                                       F.col("o_orderkey").alias("k"), F.col("m"))))
    g = o.groupBy("o_custkey").agg(hi.alias("__hi"), lo.alias("__lo"))
    return g.select("o_custkey", F.col("__hi.o_totalprice").alias("max_price"), F.col("__hi.m").alias("max_month"),
                    F.col("__lo.o_totalprice").alias("min_price"), F.col("__lo.m").alias("min_month"))


def customer_hierarchy_levels(spark: SparkSession, base: str, edges: DataFrame | None = None,
                              max_depth: int = 100) -> DataFrame:
    """Depth of every node of a parent-child hierarchy, the root at level 1.
    ``edges`` holds (node_id, parent_id) with a NULL parent for the root;
    the default derives a hierarchy from the customer keys."""
    if edges is None:
        # node 0 is the root; a customer keyed 0 is that root, not a second node
        c = read_table(spark, base, "customer").select(F.col("c_custkey").alias("node_id")) \
            .where(F.col("node_id") != 0).distinct()
        kids = c.withColumn("parent_id", F.floor((F.col("node_id") - 1) / 4).cast("bigint"))
        root = spark.range(1).select(F.lit(0).cast("bigint").alias("node_id"), F.lit(None).cast("bigint").alias("parent_id"))
        edges = root.unionByName(kids)
    return hierarchy_levels(edges, "node_id", "parent_id", max_depth).select(
        "node_id", "parent_id", F.col("level").cast("int"))


def export_customer_buckets(spark: SparkSession, base: str, buckets: int = 10) -> DataFrame:
    """Export customers for a partner as delimited files in ten bucket folders, and summarise what the files hold.

    A manifest beside them lists every file with size and time.  The job fails if the files hold other than all rows."""
    customers = read_table(spark, base, "customer")
    root = work_dir(spark, "export_customer_buckets")
    path = export_buckets(customers, f"{root}/files", buckets, "c_custkey")
    file_inventory(spark, path, "*.csv").write.parquet(f"{root}/manifest")
    written = read_delimited(spark, path, customers.schema, sep="|", multiline=True)
    out = written.groupBy("bucket").agg(F.count("*").alias("customers"), F.min("c_custkey").alias("first_key"), F.max("c_custkey").alias("last_key"),
                                        F.count("c_name").alias("named"), F.sum("c_acctbal").alias("balance"))
    out.write.parquet(f"{root}/summary")
    out = spark.read.parquet(f"{root}/summary")
    found, expected = out.agg(F.sum("customers")).first()[0] or 0, customers.count()
    if found != expected:
        raise CheckFailed(f"{found} of {expected} customers came back from {path}")
    return out
