"""Catalog analytics and governance over daily table and column
inventories (``table_catalog``, ``column_catalog``) and the job log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import date_lit, strip_decorator, ts_lit, utc_day_range
from ledgerlake.operators.joins import without_recent
from ledgerlake.plans.workload import jobs
from ledgerlake.sources.tables import read_table

SHARD_SUFFIX = r"_([0-9]{8})$"
GIB_BYTES = float(2 ** 30)


def latest_inventory(spark: SparkSession, base: str, live_only: bool = True) -> DataFrame:
    """Rows of the newest inventory day (the greatest ``snapshot_date``)."""
    t = read_table(spark, base, "table_catalog")
    day = t.agg(F.max("snapshot_date").alias("__day"))
    out = t.join(F.broadcast(day), t["snapshot_date"] == F.col("__day")).drop("__day")
    return out.where(~F.col("deleted")) if live_only else out


def shard_family(name: Column) -> Column:
    """Family of a table name: the name without a trailing '_YYYYMMDD'."""
    return F.regexp_replace(name, SHARD_SUFFIX, "")


def shard_suffix(name: Column) -> Column:
    """The 8-digit shard suffix, NULL for tables that are not shards."""
    return F.when(name.rlike(SHARD_SUFFIX), F.regexp_extract(name, SHARD_SUFFIX, 1))


def table_size_rollup(spark: SparkSession, base: str, as_of: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Table count, rows, decimal sizes and age per dataset."""
    t = latest_inventory(spark, base)
    g = t.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum(F.coalesce("row_count", F.lit(0))).cast("bigint").alias("row_count"),
        F.sum(F.coalesce("size_bytes", F.lit(0))).alias("__bytes"),
        F.min("creation_time").alias("oldest_created"), F.max("last_modified_time").alias("newest_modified"))
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("oldest_created")) / F.lit(86_400_000_000))
    return g.select("project_id", "dataset_id", "tables", "row_count",
                    (F.col("__bytes") / 1e6).alias("size_mb"), (F.col("__bytes") / 1e9).alias("size_gb"),
                    (F.col("__bytes") / 1e12).alias("size_tb"), "oldest_created", "newest_modified",
                    age.cast("int").alias("max_age_days"))


def collapse_shards(spark: SparkSession, base: str) -> DataFrame:
    """Date-sharded tables grouped into families with first and last shard.  A plain table that bears a family's name
    belongs to that family."""
    t = latest_inventory(spark, base).withColumn("__sfx", shard_suffix(F.col("table_name")))
    fam = F.when(F.col("__sfx").isNotNull(), shard_family(F.col("table_name"))).otherwise(F.col("table_name"))
    t = t.withColumn("family", fam)
    g = t.groupBy("project_id", "dataset_id", "family").agg(
        F.max(F.col("__sfx").isNotNull()).alias("is_sharded"), F.min("__sfx").alias("first_shard"), F.max("__sfx").alias("last_shard"),
        F.count(F.lit(1)).alias("shards"), F.sum(F.coalesce("size_bytes", F.lit(0))).cast("bigint").alias("size_bytes"))
    return g


def changes_without_job(spark: SparkSession, base: str, first: str = "2026-09-02", end: str = "2026-10-01", hours: int = 24) -> DataFrame:
    """Tables that changed although no logged job touched them in the day before, a sign of changes outside the log."""
    t = latest_inventory(spark, base).where((F.col("table_type") == "BASE TABLE") & utc_day_range("last_modified_time", date_lit(first), date_lit(end)))
    keys = ["project_id", "dataset_id", "table_name"]
    touched = read_table(spark, base, "job_runs").select("start_time", F.explode("referenced_tables").alias("t")).select(
        "t.project_id", "t.dataset_id", strip_decorator(F.col("t.table_id")).alias("table_name"), "start_time")
    return without_recent(t.select(*keys, "last_modified_time"), touched, keys, "last_modified_time", "start_time", hours, "last_job_start")


def column_catalog_report(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the newest shard of each family: renumbered nested paths,
    partition column and ordered cluster columns."""
    c = read_table(spark, base, "column_catalog").dropDuplicates(
        ["project_id", "dataset_id", "table_name", "field_path"])
    c = c.withColumn("family", F.when(F.col("table_name").rlike(SHARD_SUFFIX), shard_family(F.col("table_name")))
                     .otherwise(F.col("table_name")))
    newest = c.groupBy("project_id", "dataset_id", "family").agg(F.max("table_name").alias("table_name"))
    c = c.join(newest, ["project_id", "dataset_id", "family", "table_name"], "left_semi")
    tkey = ["project_id", "dataset_id", "table_name"]
    meta = c.groupBy(*tkey).agg(
        F.min(F.when(F.col("is_partitioning_column") == "YES", F.col("field_path"))).alias("partition_column"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(
            F.col("clustering_ordinal_position").isNotNull(),
            F.struct("clustering_ordinal_position", "field_path")))), lambda s: s["field_path"]), ",")
        .alias("cluster_columns"))
    w = Window.partitionBy(*tkey).orderBy("ordinal_position", "field_path")
    rows = c.withColumn("position", F.row_number().over(w).cast("int"))
    return rows.join(meta, tkey).select(*tkey, "field_path", "position", "data_type", "description",
                                        "partition_column", "cluster_columns")


STORAGE_PRICES = {"active_logical": 0.02, "long_term_logical": 0.01,
                  "active_physical": 0.04, "long_term_physical": 0.02}


def storage_forecast(spark: SparkSession, base: str, prices: dict = STORAGE_PRICES) -> DataFrame:
    """Monthly cost per dataset under logical and physical billing, with
    compression ratios; deleted tables count only on the physical side."""
    t = latest_inventory(spark, base, live_only=False).where(F.col("table_type") == "BASE TABLE")
    live = ~F.col("deleted")

    def b(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    g = t.groupBy("project_id", "dataset_id").agg(
        F.sum(F.when(live, b("active_logical_bytes")).otherwise(0)).alias("al"),
        F.sum(F.when(live, b("long_term_logical_bytes")).otherwise(0)).alias("ll"),
        F.sum(b("active_physical_bytes") + b("time_travel_physical_bytes")).alias("ap_tt"),
        F.sum(b("long_term_physical_bytes")).alias("lp"),
        F.sum(b("active_physical_bytes")).alias("ap"))
    logical = (F.col("al") / GIB_BYTES * prices["active_logical"] + F.col("ll") / GIB_BYTES * prices["long_term_logical"])
    physical = (F.col("ap_tt") / GIB_BYTES * prices["active_physical"]
                + F.col("lp") / GIB_BYTES * prices["long_term_physical"])
    return g.select("project_id", "dataset_id", logical.alias("logical_cost"), physical.alias("physical_cost"),
                    F.when(F.col("ap") != 0, F.col("al") / F.col("ap")).alias("active_ratio"),
                    F.when(F.col("lp") != 0, F.col("ll") / F.col("lp")).alias("long_term_ratio")) \
            .withColumn("cheaper", F.when(F.col("physical_cost") < F.col("logical_cost"), F.lit("physical"))
                        .otherwise(F.lit("logical")))


def stale_tables(spark: SparkSession, base: str, as_of: str = "2026-10-01T00:00:00Z",
                 min_days: int = 90, window_days: int = 30) -> DataFrame:
    """Base tables unchanged for ``min_days`` and unread in the last
    ``window_days``, largest first, with dataset totals alongside."""
    t = latest_inventory(spark, base).where(F.col("table_type") == "BASE TABLE")
    hi = ts_lit(as_of)
    lo = F.timestamp_micros(F.unix_micros(hi) - F.lit(window_days * 86_400_000_000))
    reads = jobs(spark, base, (F.col("creation_time") >= lo) & (F.col("creation_time") < hi)) \
        .select("job_id", F.inline("referenced_tables")) \
        .groupBy("project_id", "dataset_id", F.col("table_id").alias("table_name")) \
        .agg(F.count_distinct("job_id").alias("reads_30d"))
    ds = t.groupBy("project_id", "dataset_id").agg(F.sum("size_bytes").cast("bigint").alias("dataset_size_bytes"))
    days = F.floor((F.unix_micros(hi) - F.unix_micros("last_modified_time")) / F.lit(86_400_000_000)).cast("int")
    out = t.join(reads, ["project_id", "dataset_id", "table_name"], "left").join(ds, ["project_id", "dataset_id"])
    out = out.select("project_id", "dataset_id", "table_name", "size_bytes", days.alias("days_since_change"),
                     F.coalesce("reads_30d", F.lit(0)).cast("bigint").alias("reads_30d"), "dataset_size_bytes")
    return out.where((F.col("days_since_change") >= min_days) & (F.col("reads_30d") == 0)) \
              .orderBy(F.col("size_bytes").desc_nulls_last())


def inventory_diff(spark: SparkSession, base: str, old_day: str = "2026-09-28",
                   new_day: str = "2026-10-01") -> DataFrame:
    """Tables only in the older, only in the newer, or in both inventories."""
    t = read_table(spark, base, "table_catalog")
    key = ["project_id", "dataset_id", "table_name"]
    old = t.where(F.col("snapshot_date") == date_lit(old_day)).select(*key).distinct().withColumn("__o", F.lit(True))
    new = t.where(F.col("snapshot_date") == date_lit(new_day)).select(*key).distinct().withColumn("__n", F.lit(True))
    j = old.join(new, key, "full_outer")
    return j.select(*key, F.when(F.col("__n").isNull(), F.lit("removed")).when(F.col("__o").isNull(), F.lit("added"))
                    .otherwise(F.lit("kept")).alias("status"))


def sensitive_category(name: Column) -> Column:
    """Category of personal or vendor data suggested by a column name
    (case-insensitive, first rule wins), NULL when none applies."""
    n = F.lower(name)
    return (F.when(n.contains("email") & ~n.endswith("_ind"), F.lit("email"))
            .when(n.contains("ip_address") | (n == "client_ip"), F.lit("ip"))
            .when(n.contains("device") | (n == "idfa"), F.lit("device"))
            .when(n.contains("birth"), F.lit("birth_date"))
            .when(n.startswith("vendor_") | n.startswith("experian"), F.lit("vendor")))


def find_sensitive_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns whose names suggest personal or vendor data, with the size of
    their table from its latest inventory row."""
    c = read_table(spark, base, "column_catalog").where(F.col("field_path") == F.col("column_name"))
    c = c.withColumn("category", sensitive_category(F.col("column_name"))).where(F.col("category").isNotNull())
    key = ["project_id", "dataset_id", "table_name"]
    c = c.select(*key, "column_name", "category").distinct()
    t = read_table(spark, base, "table_catalog")
    latest = t.groupBy(*key).agg(F.max(F.struct("snapshot_date", "size_bytes")).alias("__l")) \
              .select(*key, F.col("__l.size_bytes").alias("size_bytes"))
    return c.join(latest, key, "left").select(*key, "column_name", "category", "size_bytes")


def remediation_plan(spark: SparkSession, base: str, drop_before: str = "2026-09-01") -> DataFrame:
    """One action per table with findings: drop old date shards, otherwise
    scrub the listed columns.  A report; nothing is changed."""
    f = find_sensitive_columns(spark, base)
    key = ["project_id", "dataset_id", "table_name"]
    g = f.groupBy(*key).agg(F.array_join(F.array_sort(F.collect_list("column_name")), ",").alias("columns"),
                            F.array_join(F.array_sort(F.collect_set("category")), ",").alias("categories"))
    sfx = shard_suffix(F.col("table_name"))
    old_shard = F.coalesce(F.try_to_date(sfx, "yyyyMMdd") < date_lit(drop_before), F.lit(False))
    return g.select(*key, F.when(old_shard, F.lit("drop")).otherwise(F.lit("scrub")).alias("action"),
                    "columns", "categories")


def query_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Per inventoried 'dataset.table' name, the query jobs whose text holds
    it as a case-insensitive substring: job count, users and billed bytes.

    A name occurs at a '.' where the text before it ends with the dataset
    and the text after it begins with the table.  Only lengths that the
    inventory has are cut out, first those of datasets, then, where one
    fits, those of tables, and both joins are on whole names.
    """
    names = read_table(spark, base, "table_catalog").select("dataset_id", "table_name").distinct() \
        .withColumn("__ds", F.lower("dataset_id")).withColumn("__tb", F.lower("table_name"))
    sizes = names.agg(F.sort_array(F.collect_set(F.length("__ds"))).alias("d"), F.sort_array(F.collect_set(F.length("__tb"))).alias("t")).first()
    longest = [max(x, default=0) for x in sizes]
    q = jobs(spark, base, (F.col("job_type") == "QUERY") & F.col("query").isNotNull()) \
        .select("job_id", "user_email", "total_bytes_billed", F.lower("query").alias("__q"))
    after = lambda text, n: F.regexp_extract_all(text, F.lit(f"(?s)\\.(?=(.{{0,{n}}}))"), 1)
    dots = q.select("job_id", "user_email", "total_bytes_billed", F.explode(F.arrays_zip(
        F.reverse(after(F.reverse("__q"), longest[0])).alias("l"), after(F.col("__q"), longest[1]).alias("r"))).alias("__d"))
    cut = lambda text, lengths: F.explode(F.array_distinct(F.transform(F.array(*map(F.lit, lengths)), lambda k: F.substring(text, F.lit(1), k))))
    left = dots.select("job_id", "user_email", "total_bytes_billed", F.col("__d.r").alias("r"), cut(F.col("__d.l"), sizes[0] or [0]).alias("l")) \
        .withColumn("__ds", F.reverse("l")).join(names.select("__ds").distinct(), "__ds")
    hits = left.select("job_id", "user_email", "total_bytes_billed", "__ds", cut(F.col("r"), sizes[1] or [0]).alias("__tb")).join(names, ["__ds", "__tb"])
    hits = hits.select("dataset_id", "table_name", "job_id", "user_email", "total_bytes_billed").distinct()
    return hits.groupBy("dataset_id", "table_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct("user_email").alias("users"),
        F.sum(F.coalesce("total_bytes_billed", F.lit(0))).cast("bigint").alias("bytes_billed"))


PARTITION_GRAINS = [(4, "year"), (6, "month"), (8, "day"), (10, "hour")]


def partition_grain(pid: Column) -> Column:
    """Grain of a partition id from its digit count: 4 year, 6 month,
    8 day, 10 hour; NULL otherwise."""
    out = None
    for n, name in PARTITION_GRAINS:
        cond = pid.rlike(rf"^[0-9]{{{n}}}$")
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def summarize_partitions(parts: DataFrame, keys: list[str], pid: str) -> DataFrame:
    """Per table: grain, id range, partition count and bytes per storage tier
    (active and long-term), from one row per partition."""
    return parts.groupBy(*keys).agg(
        F.first(partition_grain(F.col(pid)), ignorenulls=True).alias("grain"),
        F.min(pid).alias("first_partition"), F.max(pid).alias("last_partition"),
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.coalesce("active_logical_bytes", F.lit(0))).cast("bigint").alias("active_bytes"),
        F.sum(F.coalesce("long_term_logical_bytes", F.lit(0))).cast("bigint").alias("long_term_bytes"))


def partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Partitions per table from the latest inventory, where the date shards
    of a family are its partitions (the suffix is the partition id)."""
    t = latest_inventory(spark, base).withColumn("partition_id", shard_suffix(F.col("table_name"))) \
        .where(F.col("partition_id").isNotNull()).withColumn("table", shard_family(F.col("table_name")))
    return summarize_partitions(t, ["project_id", "dataset_id", "table"], "partition_id") \
        .withColumn("total_bytes", F.col("active_bytes") + F.col("long_term_bytes"))


LAYERS = [("raw", "raw"), ("stg", "staging"), ("ext", "external"), ("mart", "mart"), ("gold", "gold"),
          ("ops", "operations"), ("sandbox", "sandbox")]


def metastore_report(spark: SparkSession, base: str, as_of: str = "2026-10-01T00:00:00Z",
                     column_pattern: str = "(?i)email|ip_address|birth") -> DataFrame:
    """One row per table of the latest inventory: layer from the dataset
    name, type, age, statistics, column counts, partition and clustering,
    columns matching ``column_pattern`` and the dataset's table count."""
    t = latest_inventory(spark, base)
    c = read_table(spark, base, "column_catalog").dropDuplicates(
        ["project_id", "dataset_id", "table_name", "field_path"])
    key = ["project_id", "dataset_id", "table_name"]
    cols = c.groupBy(*key).agg(
        F.count_distinct("column_name").alias("columns"),
        F.min(F.when(F.col("is_partitioning_column") == "YES", F.col("field_path"))).alias("partition_column"),
        F.count_if(F.col("clustering_ordinal_position").isNotNull()).alias("cluster_columns"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("column_name").rlike(column_pattern),
                                                       F.col("column_name")))), ",").alias("matching_columns"))
    layer = None
    for prefix, name in LAYERS:
        cond = F.col("dataset_id").startswith(prefix)
        layer = F.when(cond, F.lit(name)) if layer is None else layer.when(cond, F.lit(name))
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("creation_time")) / F.lit(86_400_000_000)).cast("int")
    out = t.join(cols, key, "left").select(
        *key, layer.otherwise(F.lit("other")).alias("layer"), "table_type", age.alias("age_days"),
        "row_count", "size_bytes", F.coalesce("columns", F.lit(0)).alias("columns"), "partition_column",
        F.coalesce("cluster_columns", F.lit(0)).alias("cluster_columns"), "matching_columns")
    per_ds = out.groupBy("project_id", "dataset_id").agg(F.count(F.lit(1)).alias("dataset_tables"))
    return out.join(per_ds, ["project_id", "dataset_id"])


TEMP_PATH = r"(?i)(/tmp/|/_temporary/|/staging_tmp/|/tmp_)"


def normalize_location(loc: Column) -> Column:
    """Storage path without the cluster address and without date, version
    and partition parts, so equal datasets in different layouts compare
    equal."""
    path = F.regexp_replace(loc, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "")
    path = F.regexp_replace(path, r"/[A-Za-z_][A-Za-z0-9_]*=[^/]*", "")          # key=value partitions
    path = F.regexp_replace(path, r"/[0-9]{4}(/[0-9]{2}){1,3}(?=/|$)", "")        # /YYYY/MM/DD[/HH]
    path = F.regexp_replace(path, r"_[0-9]{8}(?=/|$)", "")                        # _YYYYMMDD shards
    path = F.regexp_replace(path, r"(/v[0-9]+|_v[0-9]+)(?=/|$)", "")              # versions
    return F.regexp_replace(F.regexp_replace(path, r"/+", "/"), r"/$", "")


def normalize_locations(df: DataFrame, col: str = "location") -> DataFrame:
    """Split each location into its cluster address and a normalised path;
    temporary paths are skipped."""
    cluster = F.regexp_extract(F.col(col), r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)", 1)
    return df.where(~F.col(col).rlike(TEMP_PATH)).select(
        "*", F.when(cluster != "", cluster).alias("cluster"), normalize_location(F.col(col)).alias("normalized_path"))
