"""Near-duplicate documents by HyperMinHash.

Each document's word shingles fall into buckets; a bucket stores the leading-zero count and the first mantissa
bits of its least hash, 16 bits in all.  Bands of registers find candidate clusters; inside a cluster a Jaccard
estimate, corrected for registers that agree by chance, precedes the comparison of the full shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.components import bucket_links, components, resolve, spread

REGISTERS, BAND = 192, 6
MANTISSA_BITS = 10
#: How far an estimate may fall below the threshold before the exact comparison is skipped (over seven deviations).
MARGIN = 0.25


def compress(minima: np.ndarray) -> np.ndarray:
    """Six bits for the leading-zero count and MANTISSA_BITS after the leading one, which a double already holds in this order."""
    return (minima.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


def estimate_jaccard(registers: np.ndarray, other: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """Share of equal registers, less those expected to agree by chance between sets of these sizes."""
    sizes = np.maximum(sizes, 1).astype(float)
    chance = 0.7213 * 2.0 ** -MANTISSA_BITS * sizes * size / (sizes + size) ** 2
    return ((registers == other).mean(axis=1) - chance) / (1 - chance)


def _sketched(data, offsets, count, width):
    hashes, rows = arrays.word_shingles(data, offsets, width)
    items, ends = arrays.distinct_by_row(hashes, rows, count)
    return items, ends, compress(arrays.bucket_minima(items, np.repeat(np.arange(count), np.diff(ends)), count, REGISTERS))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: id, items (distinct shingles), two order-free fingerprints of the set, and the registers."""
    def sketch(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                items, ends, registers = _sketched(arrays.LOWER[data], offsets, part.num_rows, width)
                sums = [np.concatenate(([0], np.cumsum(x, dtype=np.uint64))).astype(np.uint64) for x in (items, arrays.mix(items))]
                prints = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(ends)), *map(pa.array, prints), arrays.binary_rows(registers)],
                                                 ["id", "items", "print1", "print2", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "id long, items long, print1 long, print2 long, sketch binary")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of (id, cluster, part, text), with their registers, for the exact comparison."""
    def gather(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                items, ends, registers = _sketched(arrays.LOWER[data], offsets, part.num_rows, width)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in ("id", "cluster", "part")), arrays.binary_rows(items, ends), arrays.binary_rows(registers)],
                                                 ["id", "cluster", "part", "items", "sketch"])

    return texts.select("id", "cluster", "part", "text").mapInArrow(gather, "id long, cluster long, part int, items binary, sketch binary")


def near_duplicates(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text, any others).

    Documents are linked where den x intersection >= num x union of their sets of ``width``-word shingles (A-Z
    lower-cased, ASCII white space separates words).  A text of fewer words is one shingle; an empty or null one
    has none and is linked with nothing.  component_id is the smallest doc_id reachable, kept marks that one.
    Rows that repeat a doc_id get equal results.  An empty table gives an empty result.

    Equal sets collapse to one before the search, so a text copied a million times costs one comparison."""
    seen = sketches(docs, width).checkpoint()
    texts = seen.where("items > 0").groupBy("print1", "print2").agg(F.min("id").alias("id"), F.first("items").alias("items"), F.first("sketch").alias("sketch")).checkpoint()
    size = 2 * BAND
    keys = texts.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * size + 1, F.lit(size))))).alias("key"))
    clusters = components(bucket_links(keys)).withColumnRenamed("component", "cluster")
    parts = spread(texts.select("id", "items").join(clusters, F.col("id") == F.col("node")).drop("node"))
    members = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).join(parts, "id")

    def alike(registers, sizes):
        table = np.frombuffer(b"".join(registers), np.uint16).reshape(-1, REGISTERS)
        return lambda x, near: estimate_jaccard(table[near], table[x], sizes[near], sizes[x]) >= num / den - MARGIN

    found = components(resolve(shingle_sets(members, width), alike, num, den))
    labels = texts.select("print1", "print2", "id").join(found, F.col("id") == F.col("node"), "left").select("print1", "print2", F.coalesce("component", "id").alias("component"))
    return seen.join(labels, ["print1", "print2"], "left").select(
        F.col("id").alias("doc_id"), F.col("items").alias("n_shingles"), F.when(F.col("items") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), width=3, num=85, den=100)
