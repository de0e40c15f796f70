"""Mixing of sources to target weights by Pareto order sampling.

A source that shall give m times its words gives every document floor(m) times for certain.  For the rest each
document has inclusion odds f / (1 - f), where f is the fraction of m, and random odds u / (1 - u) from a hash of its
id.  Documents are taken in the order of random odds over inclusion odds until the source's words are reached, which
is a sample of fixed size: the cut lies near 1 for every source, however unequal their inclusion odds are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.components import stored

#: Steps of the order in which words are summed before single documents are looked at.
STEPS = 1 << 14


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each whole text, separated by ASCII white space; a null text has none."""
    def count(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                begins, _, own = arrays.word_ranges(data, offsets)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(np.bincount(own, minlength=part.num_rows))], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(count, "doc_id long, source string, size long")


def mixing_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source_size, weight, any others) with ``target``: words by weight, and ``most`` times a source's size at most.

    What a full source can't take is shared by the others, again by weight, until none is above its bound."""
    bound = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= bound
        taken, weights = sources.agg(F.sum(F.when(full, bound)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = max(level, (total - (taken or 0.0)) / weights) if weights else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), bound))
        level = raised


def mix_sources(docs: DataFrame, weight: Column | None = None, most: float = 3.0, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken), one row per row of ``docs`` (doc_id, source, text, any others).

    The mix has as many words as ``docs``, shared by ``weight``, an expression over a source's ``source`` and ``place``
    (its place by code point from 0, the null source last); the default weighs 1, 2, 3 in turn.  ``taken`` counts the
    words that the mix takes of a document, repeats included: whole copies, and ``most`` at most.  The document whose
    size is nearest to what a source still lacks closes its gap.  Reruns take the same; equal rows may differ in it.
    Null texts have no words, and nothing is taken of them; a source without words has a target of 0."""
    # The marked name has no nulls and sorts the null source last.
    name = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    sized = stored(word_counts(docs).withColumn("name", name), "mixing")
    sources = sized.groupBy("name").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    # One row per source goes through this window, not one per document.
    place = (F.row_number().over(Window.orderBy("name")) - 1).alias("place")
    weight = F.col("place") % 3 + 1 if weight is None else weight
    sources = stored(sources.select("*", place).withColumn("weight", weight.cast("double")), "mixing")
    targets = mixing_targets(sources, most).withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.withColumn("copies", F.floor("times")).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    targets = stored(targets.select("name", "source_size", "target", "copies", "rest", (F.col("times") - F.col("copies")).alias("fraction")), "mixing")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) / (F.col("fraction") / (1 - F.col("fraction")))
    docs = sized.join(targets, "name").withColumn("odds", F.when((F.col("rest") > 0) & (F.col("size") > 0), odds))
    docs = docs.withColumn("step", F.floor(F.col("odds") / (1 + F.col("odds")) * STEPS))
    steps = docs.where("step is not null").groupBy("name", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("name").orderBy("step")) - F.col("words")
    # Each source's cut: the last step that begins before its words are reached.
    cuts = steps.withColumn("before", before).where("before < rest").groupBy("name").agg(F.max(F.struct("step", "before")).alias("cut"))
    docs = docs.join(stored(cuts, "mixing"), "name", "left")
    border = docs.where("step = cut.step").withColumn("sum", F.sum("size").over(Window.partitionBy("name").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    border = border.withColumn("extra", F.col("cut.before") + F.col("sum") <= F.col("rest"))
    docs = stored(docs.where("step is null or step <> cut.step").withColumn("extra", F.coalesce(F.col("step") < F.col("cut.step"), F.lit(False))).unionByName(border.drop("sum")), "mixing")

    gaps = docs.where("extra").groupBy("name").agg(F.sum("size").alias("words"))
    gaps = stored(targets.where("rest > 0").join(gaps, "name", "left").select("name", (F.col("rest") - F.coalesce("words", F.lit(0))).alias("gap")), "mixing")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = docs.where("not extra and odds is not null").join(gaps, "name").where(off < F.col("gap")).groupBy("name").agg(F.min(F.struct(off.alias("off"), "odds", "doc_id", "size")).alias("last"))
    docs = docs.join(stored(closing, "mixing"), "name", "left")
    last = F.coalesce(~F.col("extra") & (F.col("doc_id").eqNullSafe(F.col("last.doc_id"))) & (F.col("size") == F.col("last.size")), F.lit(False))
    return docs.select("doc_id", "source", "size", "source_size", "target", ((F.col("copies") + (F.col("extra") | last).cast("int")) * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark, base: str) -> DataFrame:
    """The table ``documents`` mixed by its sources' weights 1, 2, 3 in turn."""
    return mix_sources(spark.read.parquet(f"{base}/documents.parquet")).drop("source")
