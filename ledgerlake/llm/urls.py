"""URL filter: domain and path rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

#: Host, path and verdict of the house rules.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Labelled URLs that the trees learn from, at most.
SAMPLE = 20_000
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "blocked_domain", "blocked_top"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased, and the path up to ? or #."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda k: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_of(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits a host, or a domain above it, and the start of the path; and its verdict; null if none."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [(F.concat(F.lit("."), host).endswith("." + h) & path.startswith(p), h + p, verdict) for h, p, verdict in ordered]
    return tuple(F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(row[k])) for fit, *row in fits)) for k in (0, 1))


def lexical(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path, any others) with the features that need the URL alone."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    labels = F.split("host", "\\.")
    return pages.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": entropy,
        "parameters": F.when(F.instr(url, "?") > 0, F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0).cast("double"),
        "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
        "labels": F.size(labels).cast("double"),
        "domain": F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2)),
        "top": F.element_at(labels, -1)})


def with_suffixes(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Adds the smoothed share of blocked URLs in ``known`` (domain, top, blocked) under the same domain and top domain."""
    for name in ("domain", "top"):
        share = known.groupBy(name).agg(((F.sum("blocked") + 1.0) / (F.count("*") + 2.0)).alias(f"blocked_{name}"))
        pages = pages.join(share, name, "left").fillna(0.5, [f"blocked_{name}"])
    return pages


def judge_urls(pages: DataFrame, rules=RULES, labelled: DataFrame | None = None, sample: int = SAMPLE) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row per row of ``pages`` (page_id, url, any others).

    A URL that a rule fits gets its verdict.  The others get that of boosted trees learnt from ``labelled`` (url,
    verdict), by default the URLs that rules decide, of which at most ``sample`` are used: half for the suffix
    statistics, half for the trees.  Where all labels agree, so does the verdict; without labels it is allow.
    A null URL, or one without ://, has an empty host and path."""
    split = lambda frame: frame.withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")))))
    pages = split(pages.select("page_id", F.col("url").cast("string").alias("url")))
    pages = pages.withColumns(dict(zip(("rule", "decided"), rule_of(F.col("host"), F.col("path"), rules))))
    known = pages.where("rule is not null").select("url", "host", "path", F.col("decided").alias("verdict")) if labelled is None else split(labelled.select("url", "verdict").dropna())
    known = known.select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("blocked"), F.xxhash64("url").alias("order")).distinct()
    known = lexical(known.orderBy("order", "url").limit(sample)).checkpoint()
    first = F.pmod(F.xxhash64("order"), F.lit(2)) == 0
    kinds = [row["blocked"] for row in known.where(~first).groupBy("blocked").count().collect()]
    if len(kinds) < 2:
        return pages.select("page_id", "host", "path", "rule", F.coalesce("decided", F.lit("block" if kinds == [1.0] else "allow")).alias("verdict"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, seed=7).fit(vectors.transform(with_suffixes(known.where(~first), known.where(first))).select("features", "blocked"))
    judged = trees.transform(vectors.transform(with_suffixes(lexical(pages), known.where(first))))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", F.when(F.col("prediction") > 0, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark, base: str) -> DataFrame:
    """Verdict on every URL of the table ``pages`` under the house rules."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"))
