"""Token counts without token lists, by rank-synchronous merging.

The new pre-tokens of a batch lie end to end in flat numpy arrays.  In each round every sequence finds its pair of
lowest rank and joins all places where it occurs; the symbols that are left at the end are the count."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays, bpe


def count_tokens(words: list[bytes], table: bpe.Pairs, byte_ids: np.ndarray) -> list[int]:
    """Number of tokens of each pre-token."""
    out = np.array([len(w) for w in words], np.int64)
    token = byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), out)
    while len(token) > 1:
        rank, merged = table.find(token[:-1], token[1:])
        rank = np.append(np.where(owner[:-1] == owner[1:], rank, bpe.NEVER), bpe.NEVER)
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lengths = np.diff(np.append(starts, len(owner)))
        least = np.minimum.reduceat(rank, starts)
        busy = np.repeat(least < bpe.NEVER, lengths)
        join = busy & (rank == np.repeat(least, lengths))
        # In a run such as "aaaa" the places overlap; every second one counts, from the left.
        places = np.flatnonzero(join)
        if not len(places):
            break
        fresh = np.concatenate(([True], np.diff(places) > 1))
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - first) % 2 == 0]
        token[places] = merged[places]
        stay = busy.copy()
        stay[places + 1] = False
        np.subtract.at(out, owner[places], 1)
        token, owner = token[stay], owner[stay]
    return out.tolist()


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs`` (doc_id, text, any others).

    ``tokenizer`` is a JSON file of a byte-level BPE tokenizer, read once where the job is planned.  A special string
    inside a text is one token.  A null or empty text has no bytes and no tokens."""
    table, byte_ids, special = bpe.read_merges(tokenizer)
    cut = bpe.re.compile("|".join(map(bpe.re.escape, special))) if special else None

    def run(batches):
        cache: dict[str, int] = {}
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                parts = [cut.split(text) if cut else [text] for text in texts]
                split = [[piece for own in own_parts for piece in bpe.pieces(own)] for own_parts in parts]
                bpe.remember(cache, split, lambda words: count_tokens(words, table, byte_ids), sum)
                counts = np.array([sum(map(cache.__getitem__, own)) + len(p) - 1 for own, p in zip(split, parts)], np.int64)
                sizes = np.diff(arrays.flat_bytes(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                                                 ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the table ``documents`` in the English byte-level vocabulary; over 512 tokens is over the limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
