"""Repeated passages, removed from all documents byte by byte.

Winnowing picks anchors, so that any two equal windows hold an equal anchor at the same place.  Anchors that occur
once can't lie in a repeated window.  The surroundings of the others are shards of text that line up on the anchor:
their Burrows-Wheeler transforms are merged by refining one interleave a byte at a time, a stable partition that
keeps, beside the order, where each row's common stretch with its neighbour begins.  Rows that agree with a
neighbour over a whole window are its repeated intervals; no suffix is ever sorted again."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.components import by_part

ANCHOR = 40
CHUNK = 1 << 23
#: Rows (one a surrounding) that a part holds on average before it is cut into blocks, and that are merged at once.
BLOCK_ROWS, MERGED_ROWS = 4096, 4096
OUTSIDE = 0xFF  # no byte of UTF-8


def anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the least hashed ANCHOR bytes (the leftmost, if equal) of every window inside a row, and their hashes."""
    found, prints = [], []
    place = np.uint64((1 << 24) - 1)
    for begin in range(0, max(0, len(data) - window + 1), CHUNK):
        part = data[begin:begin + CHUNK + window - 1]
        heads = np.arange(len(part) - ANCHOR + 1)
        hashes = arrays.range_hashes(part, heads, heads + ANCHOR)
        least, span, width = (hashes & ~place) | heads.astype(np.uint64), 1, window - ANCHOR + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        starts = np.arange(len(least)) + begin
        inside = starts + window <= np.repeat(offsets[1:], np.diff(offsets))[begin:begin + len(least)]
        at = (least[inside] & place).astype(np.int64)
        at = at[np.diff(at, prepend=-1) != 0]
        found.append(at + begin)
        prints.append(hashes[at])
    at, first = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_index=True)
    return at, np.concatenate(prints or [np.zeros(0, np.uint64)])[first]


def anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """(row, at, left, right, print, context) of every anchor: its surroundings reach ``left`` bytes before and ``right`` after it."""
    side = window - ANCHOR

    def find(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                at, prints = anchors(data, offsets, window)
                own = np.searchsorted(offsets, at, "right") - 1
                left, right = np.minimum(at - offsets[own], side), np.minimum(offsets[own + 1] - at - ANCHOR, side)
                context = arrays.mix(arrays.range_hashes(data, at - left, at + ANCHOR + right) + left.astype(np.uint64))
                columns = (part.column("row").to_numpy()[own], (at - offsets[own]).astype(np.int32), left.astype(np.int16), right.astype(np.int16), prints.view(np.int64), context.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "at", "left", "right", "print", "context"])

    return texts.mapInArrow(find, "row long, at int, left short, right short, print long, context long")


def repeated_spans(rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of aligned bytes, the columns [a, b) covered by windows that another row has too; a = b if none.

    All windows hold the anchor in the middle, so those of a row overlap and cover one span."""
    count, columns = rows.shape
    order, since = np.arange(count), np.zeros(count + 1, np.int64)
    begin, end = np.full(count, columns), np.zeros(count, np.int64)
    for column, cells in enumerate(np.ascontiguousarray(rows.T)):
        symbols = cells[order]
        step = np.argsort(symbols, kind="stable")
        order, symbols = order[step], symbols[step]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        refined = np.full(count + 1, column + 1)
        if len(same):
            refined[same] = np.maximum.reduceat(since, np.stack((step[same - 1] + 1, step[same] + 1), axis=1).ravel())[::2]
        since = refined
        if column >= window - 1:
            equal = np.flatnonzero(since[:-1] <= column + 1 - window)
            equal = equal[equal > 0]
            hit = order[np.concatenate((equal, equal - 1))]
            hit = hit[(rows[hit, column] != OUTSIDE) & (rows[hit, column + 1 - window] != OUTSIDE)]
            begin[hit] = np.minimum(begin[hit], column + 1 - window)
            end[hit] = column + 1
    return np.minimum(begin, end), end


def shared_spans(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(print, context, begin, end) relative to the anchor, for the surroundings in ``wanted`` (row, at, left, right, cluster, part, context)."""
    side = window - ANCHOR
    width = ANCHOR + 2 * side
    place = "at int, left short, right short, cluster long, part int, context long"

    def cut(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                places = part.column("places")
                flat = places.flatten()
                own = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                at, left, right = (flat.field(k).to_numpy().astype(np.int64) for k in ("at", "left", "right"))
                for k in range(0, len(at), MERGED_ROWS):
                    some = slice(k, k + MERGED_ROWS)
                    columns = np.arange(width) - side
                    there = (columns >= -left[some, None]) & (columns < ANCHOR + right[some, None])
                    index = np.where(there, (offsets[own[some]] + at[some])[:, None] + columns, 0)
                    rows = np.where(there, data[index], np.uint8(OUTSIDE))
                    yield pa.RecordBatch.from_arrays([*(flat.field(c).slice(k, MERGED_ROWS) for c in ("cluster", "part", "context")), arrays.binary_rows(rows)],
                                                     ["cluster", "part", "context", "bytes"])

    def merge(batches):
        def spans(parts):
            table = pa.concat_tables(parts)
            rows = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(-1, width)
            begin, end = repeated_spans(rows, window)
            some = np.flatnonzero(begin < end)
            return pa.RecordBatch.from_arrays([pa.array(table.column(c).to_numpy()[some]) for c in ("cluster", "context")] + [pa.array((x[some] - side).astype(np.int32)) for x in (begin, end)],
                                              ["print", "context", "begin", "end"])

        held, size, last = [], 0, None
        for part in by_part(batches):
            # Parts of one cluster share rows, which would count as repeats of themselves.
            cluster = part.column("cluster")[0].as_py()
            if held and cluster == last:
                yield spans(held)
                held, size = [], 0
            last = cluster
            held.append(part)
            size += part.num_rows
            if size >= MERGED_ROWS:
                yield spans(held)
                held, size = [], 0
        if held:
            yield spans(held)

    places = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "left", "right", "cluster", "part", "context")).alias("places"))
    rows = texts.join(places, "row").select("text", F.col("places").cast(f"array<struct<{place.replace(' ', ':')}>>".replace(",:", ","))).mapInArrow(cut, "cluster long, part int, context long, bytes binary")
    return rows.repartition("cluster", "part").sortWithinPartitions("cluster", "part").mapInArrow(merge, "print long, context long, begin int, end int")


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, kept): each row of ``docs`` (text and any other columns) as a struct, and its remaining bytes.

    Removes every byte covered by a string of ``window`` bytes that also starts anywhere else, in the same text or
    another one; strings are judged on the input.  Texts count as UTF-8 bytes, a null text as none.  Equal rows are
    copies of each other, so both lose what they share.  Shorter texts stay whole."""
    side = window - ANCHOR
    key = F.xxhash64(*[F.col(c).cast("string") for c in docs.columns if c in ("doc_id", "text")])
    texts = docs.select(key.alias("row"), F.col("text").cast("string").alias("text")).where(F.octet_length("text") >= window)
    found = anchor_rows(texts, window)
    # Stored, so that the join below has an exchange on both sides and can split a hot anchor.
    shared = found.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print").checkpoint()
    found = found.join(shared, "print").checkpoint()
    contexts = found.groupBy("print", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "left", "right")).alias("first"))
    kinds = contexts.groupBy("print").agg(F.count("*").alias("kinds")).where("kinds > 1").select("print", F.ceil(F.col("kinds") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("context"), F.col("blocks")).cast("int")
    part = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    wanted = contexts.join(kinds, "print").select("first.*", F.col("print").alias("cluster"), "context", F.explode(part).alias("part"))
    copies = contexts.where(f"n > 1 and first.left + first.right + {ANCHOR} >= {window}").select("print", "context", (-F.col("first.left")).cast("int").alias("begin"), (F.col("first.right") + ANCHOR).cast("int").alias("end"))
    spans = shared_spans(texts, wanted, window).union(copies).groupBy("print", "context").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    spans = found.join(spans, ["print", "context"]).groupBy("row").agg(F.collect_set(F.struct((F.col("at") + F.col("begin")).alias("a"), (F.col("at") + F.col("end")).alias("b"))).alias("repeats"))
    whole = docs.select(key.alias("row"), F.struct(*docs.columns).alias("doc")).join(spans, "row", "left")

    def strip(batches):
        for batch in batches:
            outputs = []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                text, kept, last, count = text or b"", [], 0, 0
                for a, b in sorted((r["a"], r["b"]) for r in repeats or ()):
                    if a > last or not count:
                        count += 1
                        kept.append(text[last:a])
                    last = max(last, b)
                rest = b"".join([*kept, text[last:]])
                outputs.append((len(text), len(text) - len(rest), count, rest))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array([row[k] for row in outputs], kind) for k, kind in enumerate(kinds))],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return whole.select("doc", F.col("doc.text").cast("binary").alias("text"), "repeats").mapInArrow(strip, f"doc {whole.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """``docs`` with the repeated passages cut out of text; characters that a cut splits go as a whole, and so does a document that loses all it had."""
    parts = remove_repeats(docs, window)
    rest = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit(chr(0xFFFD)), F.lit(""))).otherwise(F.col("doc.text"))
    parts = parts.withColumn("rest", rest).where("n_removed = 0 or rest <> ''")
    return parts.select(*(F.col("rest").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def documents_without_repeats(spark, base: str) -> DataFrame:
    """What is left of the table ``documents`` without repeated passages of 200 bytes or more, as a digest."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
