"""Periodic runs against a search of every period at every place."""

import random

import numpy as np

from ledgerlake.llm import arrays, periods


def by_hand(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(seed):
    """Words of a few letters, with passages that repeat, also inside one another, and end amid a period."""
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice([20, 80, 400]):
        passage = [draw.choice("abcde") for _ in range(draw.choice([1, 2, 3, 7, 20, 45]))]
        if draw.random() < 0.3:
            passage = passage * 3 + [draw.choice("fg")]
        stretch = passage * draw.choice([1, 2, 3, 9])
        words += stretch[:len(stretch) - draw.randrange(len(passage))]
    return words


def test_any_two_remainders_meet_in_the_sample():
    for i in range(periods.COVER):
        for j in range(periods.COVER):
            step = periods.STEPS[i, j]
            assert {(i + step) % periods.COVER, (j + step) % periods.COVER} <= set(periods.SAMPLED.tolist())


def test_runs_equal_a_search_of_all_periods(spark, monkeypatch):
    monkeypatch.setattr(periods, "POINTS", 500)
    texts = [made_up(k) for k in range(120)] + [["x"] * 3000, ["é", "日本"] * 6, ["a"] * 11, ["a"] * 12, []]
    blank = random.Random(1)
    rows = [("".join(word + blank.choice([" ", "\n", " \t ", "\r\n"]) for word in words), k, "r") for k, words in enumerate(texts)]
    rows += [(None, -1, "r"), (" \n", -2, "r"), ("a\u00a0a " * 12, -3, "r"), rows[0]]
    got = periods.collapse_runs(spark.createDataFrame(rows, "text STRING, doc_id BIGINT, runs STRING")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc.doc_id] if r.doc.doc_id >= 0 else ["a\u00a0a"] * 12 if r.doc.doc_id == -3 else []
        want = by_hand(words)
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_common_lengths_across_texts():
    draw = np.random.default_rng(2)
    words = draw.integers(0, 2, 4000).astype(np.uint64)
    words[1000:1900] = words[100:1000]
    words[[0, 2000, 3999]] = [7, 8, 9]
    extensions = periods.Extensions(arrays.mix(words), np.array([0, 2000, 3999]))
    a, b = np.concatenate((draw.integers(1, 900, 500), np.arange(100, 900))), np.concatenate((draw.integers(900, 1999, 500), np.arange(1000, 1800)))
    want = [next(k for k in range(2000) if words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert extensions.lengths(a, b).tolist() == want


def test_empty_table(spark):
    assert periods.collapse_runs(spark.createDataFrame([], "text STRING, doc_id BIGINT")).count() == 0
