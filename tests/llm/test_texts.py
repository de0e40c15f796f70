"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import byte_bpe, minhash, packing, passages, token_counts, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
# The extra columns bear the names of the operators' own.
SCHEMA = "doc_id BIGINT, text STRING, id INT, row STRING, component STRING, kept STRING"


def table(spark, texts):
    return spark.createDataFrame([(i, text, 1, None, "c", "k") for i, text in enumerate(texts)], SCHEMA)


def made_up(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmno") for _ in range(draw.randint(2, 7))) for _ in range(words))


ODD = [None, "", " \n\t", "one", "one two", "ONE two", "a" * 30_000, "é ü 日本語 🎉", "<|endoftext|> x", "x  y \u0085\u001c z", "tab\tand\r\nline "]


def joined(count, alike):
    root = list(range(count))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(count):
        for b in range(a):
            if alike(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(x) for x in range(count)]


def edited(text, seed, share):
    draw = random.Random(seed)
    return " ".join(made_up(draw.random(), 1) if draw.random() < share else word for word in text.split(" "))


def test_near_duplicates_equal_brute_force(spark):
    base = [made_up(k) for k in range(4)]
    texts = ODD + base + base[:2] + [edited(base[k % 4], k, 0.004 * (k % 12)) for k in range(80)]
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    sets = [shingles(text) for text in texts]
    want = joined(len(texts), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(table(spark, texts), 3, 85, 100).collect()}
    assert got == {i: (len(sets[i]), c, i == c) for i, c in enumerate(want)}


def test_blocks_of_a_large_cluster_meet(spark, monkeypatch):
    from ledgerlake.llm import components
    monkeypatch.setattr(components, "BLOCK_ITEMS", 500)
    base = made_up(1, 200)
    got = minhash.near_duplicates(table(spark, [base] + [edited(base, k, 0.01) for k in range(60)]), 3, 60, 100)
    assert got.where("kept").count() == 1


def test_repeated_passages_equal_brute_force(spark):
    shared = made_up(5, 80)
    texts = ODD + ["b" * 450, made_up(6) + shared + made_up(7), shared[3:] + made_up(8), made_up(9) + " é" + shared[:260], made_up(10)]
    data, seen = [(text or "").encode() for text in texts], {}
    for own in data:
        for i in range(len(own) - 199):
            seen[own[i:i + 200]] = seen.get(own[i:i + 200], 0) + 1
    want = {}
    for k, own in enumerate(data):
        gone = [False] * len(own)
        for i in range(len(own) - 199):
            if seen[own[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[k] = (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g))
    got = passages.remove_repeats(table(spark, texts)).collect()
    assert {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert passages.without_repeats(table(spark, texts)).columns == table(spark, texts).columns


def test_common_phrase_repeats_nothing_around_it(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_ROWS", 4)
    phrase = made_up(12, 50)[:190]
    texts = [f"{made_up(100 + k)} {phrase} {made_up(200 + k)}" for k in range(20)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert {r.n_removed for r in passages.remove_repeats(table(spark, texts)).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_repeated_rows_stay_once(spark):
    copy, near, nameless = made_up(20, 80), made_up(21, 80), made_up(22, 80)
    rows = [(1, copy), (1, copy), (3, near), (2, near + " end"), (2, near), (None, nameless), (None, nameless), (4, made_up(23, 80)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 0)], "doc_id BIGINT, toxic INT").write.parquet(f"{labels}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, labels).checkpoint()
    got = sorted(((r.doc_id or 0, r.text) for r in docs.collect()), key=lambda r: r[0])
    assert [r[0] for r in got] == [0, 1, 2, 4, 5]
    assert (got[0][1], got[1][1]) == (nameless, copy) and got[2][1].startswith(near)


def test_only_emptied_documents_go(spark):
    passage = made_up(24, 80)
    got = corpus_pipeline.cut_repeated_passages(spark, table(spark, [passage, passage, "", None, " ", "own"]), "")
    assert {r.doc_id: r.text for r in got.collect()} == {2: "", 3: None, 4: " ", 5: "own"}


@needs_vocabulary
def test_encodings_equal_the_libraries(spark):
    import base64
    import tiktoken
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + [made_up(k) for k in range(20)]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = [library.encode_ordinary(text or "") for text in texts]
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encode_and_decode(table(spark, texts), path).collect()}
    assert got == {i: (len(x), digest(",".join(map(str, x)).encode()), digest((texts[i] or "").encode())) for i, x in enumerate(ids)}
    other = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(table(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(other.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


@needs_vocabulary
def test_packing_is_gapless_and_holds_every_token(spark):
    import zlib
    import numpy as np
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), ODD + [made_up(k, 30 * k) for k in range(20)]
    rows = packing.pack(table(spark, texts), path, capacity=128).collect()
    want = {}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k): (a, len(ids[a:a + 128]), zlib.crc32(ids[a:a + 128].tobytes())) for k, a in enumerate(range(0, len(ids), 128))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 128
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 128 + 1


def test_best_fit_closes_the_fullest():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 3, 8, 4, 9)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (3, 0)]


def test_disguised_insults_are_read_and_scored(spark):
    # "zork" and "blarg" are made-up insults.
    draw = random.Random(3)
    forms = ["zork", "z0rk", "zzzzork", "blarg", "bl4rg", "b l a r g"]
    texts = [made_up(k, 40) + (" " + draw.choice(forms[::3]) + " " + draw.choice(forms) if k % 3 == 0 else "") for k in range(400)] + [None, ""]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)] + [(400, None)], "doc_id BIGINT, toxic INT")
    rows = toxicity.score_toxicity(table(spark, texts), labels).select("doc.doc_id", "held_out", "score", "predicted").collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum((r.doc_id % 3 == 0) == bool(r.predicted) for r in held) >= 0.95 * len(held) > 0
    assert {r.predicted for r in rows if r.doc_id >= 400} == {0}


def test_every_label_is_learnt_from(spark):
    # "zork" is a made-up insult; it stands only in the texts that come last by the hash of their id.
    ids = spark.range(25_000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") > 9_100_000_000_000_000_000).cast("int").alias("toxic")).checkpoint()
    docs = ids.select("doc_id", F.when(F.col("toxic") > 0, "a zork here").otherwise("a plain text").alias("text"))
    _, shares, weights, _ = toxicity.fit(docs, ids)
    assert "zork" in shares and "zork" in weights


def test_spaced_insults_are_scored(spark):
    # "zork" and "blarg" are made-up insults.
    plain = [made_up(k, 40) + (f" a {('zork', 'blarg')[k % 2]}" if k % 3 == 0 else " a") for k in range(400)]
    hidden = ["a b l a r g", "z o r k b l a r g", "z  o  r  k", "b\tl\n4 r g", "a z 0 r k"]
    texts = plain + [f"{made_up(1000 + k, 20)} {form} {made_up(2000 + k, 20)}" for k, form in enumerate(hidden + ["a b c d"])]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id BIGINT, toxic INT")
    rows = toxicity.score_toxicity(table(spark, texts), labels).where("doc.doc_id >= 400").collect()
    assert {r.doc.doc_id - 400: r.predicted for r in rows} == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 0}


def test_small_groups_are_read_together_and_never_cut():
    import numpy as np
    import pyarrow as pa
    from ledgerlake.llm.components import whole_parts
    sizes = [1, 2, 30, 1, 1, 5, 3, 2]
    keys = np.repeat(np.arange(len(sizes)), sizes)
    batches = pa.table({"cluster": keys, "part": keys * 0}).to_batches(max_chunksize=4)
    got = [(rows.column("cluster").to_pylist(), counts.tolist()) for rows, counts in whole_parts(batches, 6)]
    assert sum((a for a, _ in got), []) == keys.tolist() and sum((b for _, b in got), []) == sizes
    assert len(got) < len(sizes) and list(whole_parts([], 6)) == []
