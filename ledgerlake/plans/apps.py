"""Mobile attribution jobs over the app install feed (``app_installs``)
and member aliases: identity resolution, latest device per install and
data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.members import resolve_ids
from ledgerlake.sources.tables import read_table


def installs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_installs")


def resolve_app_identity(spark: SparkSession, base: str) -> DataFrame:
    """Install events mapped to members through alias ids or tokens."""
    i = installs(spark, base).select("install_id", "app_id", F.trim("customer_user_id").alias("cuid")) \
        .where(F.col("cuid").isNotNull() & (F.col("cuid") != "")).distinct()
    return resolve_ids(i, "cuid", spark, base).select("install_id", "app_id", "member_token").distinct()


def normalize_app_name(c):
    n = F.lower(F.trim(c))
    return F.regexp_replace(F.regexp_replace(n, r" \(ios\)$", ""), r" - android$", "")


def latest_device_per_install(spark: SparkSession, base: str) -> DataFrame:
    """Newest record per install with first-seen time and normalised app name."""
    i = installs(spark, base)
    # one aggregate: the least struct led by the negated event time is the
    # newest record, ties going to the least event_name, then feed
    rec = F.struct((-F.unix_micros("event_ts")).alias("__nts"), "event_name", "feed", "app_id", "app_name",
                   "platform", "ios_ad_id", "android_ad_id", "customer_user_id", "install_ts", "event_ts")
    g = i.groupBy("install_id").agg(F.min(rec).alias("__r"), F.min("install_ts").alias("first_seen"))
    latest = g.select("install_id", "first_seen", "__r.*")
    return latest.select(
        "install_id", "app_id", normalize_app_name(F.col("app_name")).alias("app_name_norm"),
        F.lower("platform").alias("platform"), "event_name", "event_ts", "first_seen", "ios_ad_id",
        "android_ad_id", "customer_user_id")


def device_member_map(spark: SparkSession, base: str, min_anonymous_len: int = 20) -> DataFrame:
    """Advertising id per install mapped to a member; anonymous installs
    kept only when their id looks real."""
    d = latest_device_per_install(spark, base)
    ad = F.when(d["platform"] == "ios", F.col("ios_ad_id")).when(d["platform"] == "android", F.col("android_ad_id"))
    d = d.withColumn("ad_id", F.when(ad != "", ad)).withColumn("cuid", F.trim("customer_user_id"))
    ids = d.select("install_id", "cuid").where(F.col("cuid").isNotNull() & (F.col("cuid") != ""))
    members = resolve_ids(ids, "cuid", spark, base).groupBy("install_id").agg(F.min("member_token").alias("member_token"))
    j = d.join(members, "install_id", "left")
    keep = F.col("member_token").isNotNull() | (F.coalesce(F.length("ad_id"), F.lit(0)) >= min_anonymous_len)
    return j.where(keep).select("install_id", "platform", "ad_id", "member_token")


def check_install_member_one_to_one(spark: SparkSession, base: str) -> DataFrame:
    """Each install maps to exactly one user id and back (distinct pairs)."""
    i = installs(spark, base).where(F.col("customer_user_id").isNotNull() & (F.col("customer_user_id") != ""))
    pairs = i.select("install_id", "customer_user_id").distinct()
    a = pairs.agg(F.count_distinct("install_id").alias("a"), F.count_distinct("customer_user_id").alias("b"),
                  F.count(F.lit(1)).alias("p"))
    return a.select(F.lit("install_user_one_to_one").alias("check"), F.col("a").alias("distinct_installs"),
                    F.col("b").alias("distinct_users"), F.col("p").alias("distinct_pairs"),
                    (~((F.col("a") == F.col("b")) & (F.col("b") == F.col("p")))).alias("failed"))
