"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most the sequence length; only longer documents are cut.  A bounded-space online
best fit places the pieces: a fixed number of sequences is open, a bitset has a bit for each free length at which
one is open, and the lowest bit at or above a piece's length is its best fit.  When all places are taken, the fullest closes."""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays, bpe

OPEN = 512
#: Distinct words that a Python worker remembers; when full it starts afresh.
REMEMBERED = 800_000
#: The characters at which a text may be cut before the tokenizer, which drops them, sees it.
BLANK = re.compile("[ \n]+")


class BestFit:
    """Places lengths one by one; ``place`` returns the sequence and the offset in it."""

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self.levels, self.by_free = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        own = self.by_free[free]
        sequence = own.pop()
        if not own:
            self.levels ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fits = self.levels >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.places:
                self._take((self.levels & -self.levels).bit_length() - 1)
            free, sequence, self.made = self.capacity, self.made, self.made + 1
        if rest := free - length:
            self.by_free[rest].append(sequence)
            self.levels |= 1 << rest
            self.open += 1
        return sequence, self.capacity - free


class Words:
    """Token ids, as bytes, of words cut out at blanks.

    Words of letters, with a punctuation mark at most, go to the vocabulary's merges alone; the whole tokenizer would
    give them the same ids at several times the cost.  It encodes everything else."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.whole = Tokenizer.from_str(definition)
        self.merges = self.whole.model
        self.marks = {"": b""} | {mark: self._full(mark) for mark in string.punctuation}

    def _full(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, word: str) -> bytes:
        body, mark = (word[:-1], word[-1]) if word and word[-1] in self.marks else (word, "")
        if body.isascii():
            lower = body.lower()
        else:
            lower = "".join(map(str.lower, unicodedata.normalize("NFC", body)))
        if not lower.isalpha() or not body.isalpha():
            return self._full(word)
        shown = lower if lower.isascii() else "".join(map(bpe.LETTERS.__getitem__, lower.encode()))
        return np.array([token.id for token in self.merges.tokenize(shown)], "<u4").tobytes() + self.marks[mark]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and an end id, cut after every ``capacity`` ids."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words, cache = Words(definition), {}
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                texts = [BLANK.sub(" ", text or "").split(" ") for text in part.column("text").to_pylist()]
                if len(cache) > REMEMBERED:
                    cache.clear()
                cache.update((word, words.ids(word)) for word in set().union(*texts) if word not in cache)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = b"".join(map(cache.__getitem__, text)) + end
                    for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[a:a + 4 * capacity]
                        rows.append((doc_id, k, a // 4, len(own) // 4, zlib.crc32(own)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, places: int = OPEN) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece of ``docs`` (doc_id, text, any others).

    A null or empty text is the end id alone.  Pieces are dealt to tasks by a hash and adaptive execution joins small
    parts, so that a task packs as many as it can; at most ``places`` sequences a task are left partly filled.
    A repeated task meets the pieces in the same order and gives the same places."""
    def run(batches):
        fit, task = BestFit(capacity, places), TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                where = np.array([fit.place(n) for n in batch.column("length").to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(where[:, 0] + task), pa.array(where[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece")
    return token_pieces(docs, tokenizer, capacity, end_id).repartition(order).sortWithinPartitions(order, "doc_id", "piece", "ids_crc32").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the table ``documents`` into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
