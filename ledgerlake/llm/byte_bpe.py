"""Byte-level BPE encoding and decoding.

A segment tree over a pre-token's byte positions keeps the leftmost pair of least rank at its root.  A merge joins
that pair and updates the leaves of the live neighbours, each in as many steps as the tree has levels.  Pre-tokens
of one length class share numpy arrays, one tree a column, so that a step serves all of them."""

from __future__ import annotations

import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays, bpe

#: Tree cells of the pre-tokens that are merged together.
CELLS = 1 << 20


def _merge(words: list[bytes], width: int, table: bpe.Pairs, byte_ids: np.ndarray) -> list[tuple[int, ...]]:
    count = len(words)
    own = np.arange(count)
    sizes = np.array([len(w) for w in words])
    token = np.full((width + 1, count), -1, np.int64)  # the last row stands for "no neighbour"
    cells = np.arange(width)[:, None] < sizes
    token[:width].T[cells.T] = byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    after = np.where(np.arange(1, width + 1)[:, None] < sizes, np.arange(1, width + 1)[:, None], width)
    before = np.tile(np.arange(-1, width - 1)[:, None], (1, count))
    merged = np.zeros((width, count), np.int64)
    tree = np.full((2 * width, count), bpe.NEVER * width)
    rank, merged[:width - 1] = table.find(token[:width - 1], token[1:width])
    tree[width:2 * width - 1] = rank * width + np.arange(width - 1)[:, None]
    for level in range(width.bit_length() - 2, -1, -1):
        a = 1 << level
        tree[a:2 * a] = np.minimum(tree[2 * a:4 * a:2], tree[2 * a + 1:4 * a:2])

    def update(at, who, rank):
        node = at + width
        tree[node, who] = rank * width + at
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[node, who] = np.minimum(tree[2 * node, who], tree[2 * node + 1, who])

    while len(own := own[tree[1, own] < bpe.NEVER * width]):
        at = tree[1, own] % width
        gone = after[at, own]
        token[at, own] = merged[at, own]
        token[gone, own] = -1
        follows = after[gone, own]
        after[at, own] = follows
        inner = follows < width
        before[follows[inner], own[inner]] = at[inner]
        update(gone, own, np.full(len(own), bpe.NEVER))
        rank, merged[at, own] = table.find(token[at, own], token[follows, own])
        update(at, own, rank)
        left = before[at, own]
        some = left >= 0
        left, who = left[some], own[some]
        rank, merged[left, who] = table.find(token[left, who], token[at[some], who])
        update(left, who, rank)
    live = token[:width].T >= 0
    flat, ends = token[:width].T[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
    return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]


def encode_words(words: list[bytes], table: bpe.Pairs, byte_ids: np.ndarray) -> list[tuple[int, ...]]:
    """Token ids of each pre-token."""
    out: list[tuple[int, ...]] = [()] * len(words)
    classes: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        if word:
            classes.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(i)
    for width, members in classes.items():
        step = max(1, CELLS // width)
        for k in range(0, len(members), step):
            some = members[k:k + step]
            for i, ids in zip(some, _merge([words[i] for i in some], width, table, byte_ids)):
                out[i] = ids
    return out


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), one row per row of ``docs`` (doc_id, text, any others).

    ids_sha256 digests the decimal ids joined by commas, decoded_sha256 the bytes that decoding the ids gives back.
    A null or empty text has no tokens and the digests of nothing.  ``vocabulary`` is a file of base64 tokens and
    ranks, read once where the job is planned.  Special tokens are ordinary text."""
    tokens, table, byte_ids = bpe.read_ranks(vocabulary)

    def run(batches):
        cache: dict[str, tuple[int, ...]] = {}
        decimal = [str(i).encode() for i in range(len(tokens))]
        join = lambda parts: tuple(chain.from_iterable(parts))
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                texts = [bpe.pieces(text or "") for text in part.column("text").to_pylist()]
                bpe.remember(cache, texts, lambda words: encode_words(words, table, byte_ids), join)
                rows = []
                for text in texts:
                    ids = list(chain.from_iterable(map(cache.__getitem__, text)))
                    rows.append((len(ids), hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest(),
                                 hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the table ``documents`` with the multilingual byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
