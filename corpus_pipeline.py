"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes (spark, docs, base), works on all that the stage before it kept, and
returns documents with the columns they came with; the last returns the packed pieces.  Results are written as
Parquet under spark.checkpoint.dir and read again, so that a lost executor or a restart repeats one stage at most."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import lines, minhash, packing, passages, toxicity
from ledgerlake.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score under 0.5, learnt from the table ``labels``."""
    return toxicity.score_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet")).where("predicted = 0").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those with nothing left go."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of each group whose five-word shingles are alike to 0.8 or more: that of the smallest doc_id, rows without one last.

    Of equal rows one stays too.  Texts without words belong to no group and all stay."""
    row = F.xxhash64("doc_id", F.lit(0), "text")
    ids = docs.groupBy(row.alias("_row")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    groups = minhash.near_duplicates(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("component")).join(ids, "_row").checkpoint()
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("_row"))
    groups = groups.select("_row", "copies").join(first.select("_row", F.lit(True).alias("first")), "_row", "left").where("first is null or copies > 1").checkpoint()
    whole = docs.select(row.alias("_row"), F.struct(*docs.columns).alias("doc"))
    repeated = whole.join(groups.where("first").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return whole.join(groups.select("_row"), "_row", "left_anti").unionByName(repeated).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that stand elsewhere too; those with nothing left go."""
    return passages.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base``."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
