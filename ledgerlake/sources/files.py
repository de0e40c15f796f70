"""Readers for landed files: delimited text, JSON lines with quarantine,
partitioned folders, date-sharded table families and raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sinks.files import ISO_MICROS
from ledgerlake.sinks.versioned import list_dirs

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str = ",", header: bool = True, multiline: bool = False) -> DataFrame:
    """Delimited files with a header, quoted fields and ISO timestamps.
    A declared schema avoids the extra inference pass over the data."""
    r = (spark.read.option("header", header).option("sep", sep).option("escape", '"')
         .option("multiLine", multiline).option("timestampFormat", ISO_MICROS)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", "\0"))  # what an empty field becomes inside the parser; keeps a quoted "" apart
    if multiline:
        r = r.option("lineSep", "\n")  # else line ends inside fields would be unified
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", True)
    return r.csv(path)


class MalformedInput(RuntimeError):
    """Raised by strict reads when a line does not parse."""


def read_json_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                         strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """JSON lines read with a declared schema.

    Returns ``(good, rejected)``: good rows in the schema, and one row per
    malformed line with its raw text and file name.  The parse is cached
    because the two outputs split one read.  ``strict`` fails on the first
    malformed line instead.
    """
    if strict:
        df = spark.read.schema(schema).option("mode", "FAILFAST").option("timestampFormat", ISO_MICROS).json(path)
        return df, spark.createDataFrame([], T.StructType([
            T.StructField("raw", T.StringType()), T.StructField("file_name", T.StringType())]))
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(full).option("mode", "PERMISSIVE").option("timestampFormat", ISO_MICROS)
          .option("columnNameOfCorruptRecord", CORRUPT).json(path)
          .withColumn("__file", F.col("_metadata.file_name"))).cache()
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "__file")
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw"), F.col("__file").alias("file_name"))
    return good, bad


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array, over any number of lines, as one row per element; a broken file fails the read.

    A file is parsed by one task, as an array can't be split; many files load in parallel."""
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").option("recursiveFileLookup", True)
            .option("timestampFormat", ISO_MICROS).json(path))


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType | None = None) -> DataFrame:
    """Files in ``key=value`` folders; the keys become columns and filters on
    them prune folders."""
    r = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def read_shards(spark: SparkSession, root: str, prefix: str, lo: str, hi: str,
                fmt: str = "parquet") -> DataFrame:
    """Union of the date-shard family ``<prefix>YYYYMMDD`` under ``root`` with
    suffix in [lo, hi], plus ``shard_date``.  Only the named shard folders
    are listed to the reader, so shards outside the range are never read."""
    names = [n for n in list_dirs(spark, root)
             if n.startswith(prefix) and n[len(prefix):].isdigit() and len(n) == len(prefix) + 8
             and lo <= n[len(prefix):] <= hi]
    if not names:
        raise FileNotFoundError(f"no shards {prefix}{lo}..{prefix}{hi} under {root}")
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    df = spark.read.format(fmt).load(paths)
    suffix = F.regexp_extract(F.col("_metadata.file_path"), rf"/{prefix}(\d{{8}})/", 1)
    return df.withColumn("shard_date", F.to_date(suffix, "yyyyMMdd"))


def read_log_lines(spark: SparkSession, path: str, pattern: str, fields: list[str]) -> DataFrame:
    """Typed fields pulled from text lines by one regex with a group per
    field; lines that do not match are dropped; the file name is kept."""
    df = spark.read.option("lineSep", "\n").text(path).withColumn("file_name", F.col("_metadata.file_name"))
    df = df.where(F.col("value").rlike(pattern))
    return df.select(*[F.regexp_extract("value", pattern, i + 1).alias(f) for i, f in enumerate(fields)],
                     "file_name")


def file_inventory(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """One row per stored object: path, size and modification time."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(path).drop("content"))


def read_jdbc(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel relational extract: ``partitions`` range queries on a
    numeric column."""
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_delimited_quarantine(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                              mode: str = "PERMISSIVE") -> tuple[DataFrame, DataFrame]:
    """Delimited files with a declared schema.  ``PERMISSIVE`` returns
    ``(good, rejected)`` where rejected rows keep the raw line;
    ``DROPMALFORMED`` drops bad lines; ``FAILFAST`` raises on the first."""
    if mode.upper() != "PERMISSIVE":
        df = (spark.read.option("header", True).option("sep", sep).option("mode", mode.upper())
              .option("timestampFormat", ISO_MICROS).schema(schema).csv(path))
        return df, spark.createDataFrame([], T.StructType([T.StructField("raw", T.StringType())]))
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT).option("timestampFormat", ISO_MICROS)
          .schema(full).csv(path)).cache()
    return (df.where(F.col(CORRUPT).isNull()).drop(CORRUPT),
            df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw")))


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Each line kept whole as a JSON value (``VARIANT``; NULL when it does
    not parse) with its raw text, for schema-on-read.  ``key=value``
    folders such as day and hour become columns."""
    df = spark.read.option("basePath", path).text(path)
    return df.withColumn("payload", F.try_parse_json("value")).withColumnRenamed("value", "raw")


def generate_rows(spark: SparkSession, n: int, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """Synthetic order rows built on executors from ``spark.range``: id,
    customer, amount and order time derived from seeded hashes of the id,
    so any ``n`` is generated in parallel and the same seed gives the same
    rows."""
    r = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    h = F.xxhash64(F.col("id"), F.lit(seed))
    return r.select(
        F.col("id").alias("order_id"),
        F.pmod(h, F.lit(max(1, n // 10))).alias("customer_id"),
        (F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(100_000)) / 100.0).alias("amount"),
        F.timestamp_seconds(F.lit(1_788_220_800) + F.pmod(h, F.lit(30 * 86_400))).alias("order_ts"))


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over DataFrames registered
    as temporary views; values are bound, never pasted into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
