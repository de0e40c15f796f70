"""Toxicity scores that see through disguised spelling.

Digits and signs for letters, stretched letters and spaced-out words span a lattice of readings.  A Viterbi search
under a character language model of the whole corpus picks the likeliest one, and the restored text is scored.
Between single characters each space may end a word or not; there the frequencies of known words count too."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.components import stored

#: Letters that digits and signs may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
PUNCTUATION = " \t.,;:!?\"'()[]{}<>#%&*-_=~/\\"
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
STRETCHED = re.compile(r"(.)\1\1")
#: Terms that the score knows, words whose reading a Python worker remembers.
TERMS, REMEMBERED = 50_000, 400_000
#: Characters of a spaced-out word, at most, and the share of words that aren't known.
LONGEST, UNKNOWN = 30, 0.02

#: Bytes of lower-case text by class: 0 for what isn't a letter, a to z, and 32 classes for bytes of other letters.
CLASSES = np.zeros(256, np.int64)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:] = 27 + (np.arange(128) & 31)


def language_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a character class after two others, [a, b, c], counted over all texts."""
    def count(batches):
        total = np.zeros(1 << 18, np.int64)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                kind = CLASSES[arrays.LOWER[arrays.flat_bytes(part.column("text"))[0]]]
                total += np.bincount(kind[:-2] << 12 | kind[1:-1] << 6 | kind[2:], minlength=1 << 18) if len(kind) > 2 else 0
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["gram", "n"])

    counts = np.full(1 << 18, 0.1)
    found = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts[found["gram"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    counts = counts.reshape(64, 64, 64)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def read_word(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word; plain words come back as they are."""
    if word.isalpha() and not STRETCHED.search(word):
        return word
    if sum(map(str.isalpha, word)) < 2:
        return word
    if re.fullmatch(r"\w(?:[.\-_]\w)+", word):
        word = re.sub(r"[.\-_]", "", word)
    best = {(0, 0): (0.0, "")}
    for letter, run in groupby(word):
        size = len(list(run))
        readings = [letter] if letter.isalpha() else [*READINGS.get(letter, letter)]
        options = [r * n for r in readings for n in ((1, 2) if size > 2 else (size,))]
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in best.items():
            for option in options:
                x, y, total = a, b, score
                for byte in option.encode():
                    kind = int(CLASSES[byte])
                    total, x, y = total + float(model[x, y, kind]), y, kind
                if (x, y) not in step or step[x, y][0] < total:
                    step[x, y] = total, text + option
        best = step
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in best.items())[1]


class Reader:
    """Restored words of texts, with a bounded memory of those met before."""

    def __init__(self, model: np.ndarray, shares: dict[str, float] | None = None):
        self.model, self.shares, self.known, self.joined = model, shares or {}, {}, {}

    def _join(self, letters: str) -> tuple[float, str]:
        """Log-probability of the word that these characters spell, and the word."""
        word = read_word(letters, self.model)
        kinds = [0, 0, *CLASSES[np.frombuffer(word.encode(), np.uint8)].tolist(), 0]
        spelt = sum(float(self.model[kinds[k], kinds[k + 1], kinds[k + 2]]) for k in range(len(kinds) - 2))
        return float(np.log((1 - UNKNOWN) * self.shares.get(word, 0.0) + UNKNOWN * np.exp(spelt) + 1e-300)), word

    def spaced(self, run: str) -> set[str]:
        """Words of a run of single characters, where each space is a word break or none."""
        letters = "".join(run.split())
        best = [(0.0, 0, "")]
        for end in range(1, len(letters) + 1):
            options = []
            for begin in range(max(0, end - LONGEST), end):
                part = letters[begin:end]
                if part not in self.joined:
                    self.joined[part] = self._join(part)
                score, word = self.joined[part]
                options.append((best[begin][0] + score, begin, word))
            best.append(max(options))
            if len(self.joined) > REMEMBERED:
                self.joined.clear()
        words, end = set(), len(letters)
        while end:
            _, end, word = best[end]
            words.add(word)
        return words

    def words(self, text: str) -> set[str]:
        text = text.lower()
        tokens = set(text.split())
        spaced = SPACED.findall(text) if any(len(token) == 1 for token in tokens) else ()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for token in [token for token in tokens if token not in self.known]:
            core = token.strip(PUNCTUATION)
            self.known[token] = read_word(core if len(core) > 1 else token, self.model)
        return set(map(self.known.__getitem__, tokens)).union(*map(self.spaced, spaced))


def terms(words: set[str]) -> set[str]:
    """What is weighed: words, and how they begin, for forms that the labelled texts lack."""
    return words | {word[:4] + "+" for word in words if len(word) > 4} | {word[:6] + "+" for word in words if len(word) > 6}


def features(words: set[str], weights: dict[str, float]) -> list[float]:
    """Strongest evidence, the sum of the three strongest, how many terms speak for toxicity, and their share."""
    found = terms(words)
    hits = sorted((weights[term] for term in found & weights.keys()), reverse=True)
    return [hits[0] if hits else 0.0, sum(hits[:3]), float(np.log1p(len(hits))), len(hits) / (len(found) + 10)]


def _logistic(rows: DataFrame) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression on ``rows`` (a, b, c, d, toxic), by Newton steps.

    Each step adds up gradient and curvature where the rows lie; only these sums travel."""
    w, ridge = np.zeros(5), np.diag([0.1] * 4 + [1e-6])

    def sums(batches):
        total = np.zeros(31)
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy() for c in ("a", "b", "c", "d")] + [np.ones(batch.num_rows)])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            total += np.concatenate(((x.T @ (x * (p * (1 - p))[:, None])).ravel(), x.T @ (batch.column("toxic").to_numpy() - p), [batch.num_rows]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(31)), pa.array(total)], ["k", "v"])

    for _ in range(30):
        found = {row["k"]: row["v"] for row in rows.mapInArrow(sums, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()}
        total = np.array([found.get(k, 0.0) for k in range(31)])
        if not total[30]:
            return np.array([0, 0, 0, 0, -3.0])
        step = np.linalg.solve(total[:25].reshape(5, 5) + ridge + 1e-9 * np.eye(5), total[25:30] - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, float], dict[str, float], np.ndarray]:
    """Language model, shares of the commonest words, term weights and regression, learnt from all rows of ``labels`` (doc_id, toxic).

    Half of them give the terms' weights, the other half the regression.  Rows without a label count for nothing."""
    model = language_model(docs)
    chosen = labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["_id"])
    half = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(1)), F.lit(2)) == 0

    def labelled(first: bool) -> DataFrame:
        # Only the half that is asked for travels, and the labels are the hashed side, so that no text is sorted.
        return docs.where(half("doc_id") == first).join(chosen.where(half("_id") == first).hint("shuffle_hash"), F.col("doc_id") == F.col("_id")).select("text", "toxic").fillna("", ["text"])

    def count(batches):
        reader, seen = Reader(model), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[int(toxic > 0)].update(terms(reader.words(text)))
                if len(seen[0]) > 500_000:
                    yield _counts(seen)
                    seen = {0: Counter(), 1: Counter()}
        yield _counts(seen)

    sizes = {bool(r["bad"]): r["n"] for r in labelled(True).groupBy((F.col("toxic") > 0).alias("bad")).agg(F.count("*").alias("n")).collect()}
    clean, bad = sizes.get(False, 0) + 2.0, sizes.get(True, 0) + 2.0
    weight = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("clean") + 0.5) / clean)
    found = labelled(True).mapInArrow(count, "term string, clean long, bad long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad")).where("clean + bad > 2").checkpoint()
    common = found.where("term not like '%+'").select("term", (F.col("clean") + F.col("bad")).alias("n")).orderBy(F.desc("n"), "term").limit(TERMS).collect()
    total = sum(row["n"] for row in common)
    shares = {row["term"]: row["n"] / total for row in common}
    found = found.where("bad > 2").select("term", weight.alias("weight")).where("weight > 1").orderBy(F.desc("weight"), "term").limit(TERMS).collect()
    weights = {row["term"]: row["weight"] for row in found}

    def measure(batches):
        reader = Reader(model, shares)
        for batch in batches:
            rows = [features(reader.words(text), weights) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.float64()) for k in range(4)] + [pc.greater(batch.column("toxic"), 0).cast(pa.float64())], ["a", "b", "c", "d", "toxic"])

    rows = stored(labelled(False).mapInArrow(measure, "a double, b double, c double, d double, toxic double"), "toxicity")
    return model, shares, weights, _logistic(rows)


def _counts(seen: dict[int, Counter]) -> pa.RecordBatch:
    both = list(seen[0].keys() | seen[1].keys())
    return pa.RecordBatch.from_arrays([pa.array(both, pa.string()), *(pa.array([seen[k][t] for t in both], pa.int64()) for k in (0, 1))], ["term", "clean", "bad"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc, held_out, score, predicted): each row of ``docs`` (doc_id, text, any others) as a struct, with a score from 0 to 1.

    Of ``labels`` (doc_id, toxic) only rows where crc32 of the id as text isn't divisible by 5 are learnt from; the
    others are held out.  Only the text enters a score; a null or empty text has the score of one without evidence.
    Without any label every score is that of a rare event."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5 == 0
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    model, shares, weights, regression = fit(texts, labels.where(~held_out("doc_id")))

    def score(batches):
        reader = Reader(model, shares)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                rows = np.array([features(reader.words(text or ""), weights) for text in part.column("text").to_pylist()])
                values = 1 / (1 + np.exp(-np.clip(rows @ regression[:-1] + regression[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(values)], ["doc", "score"])

    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").cast("string").alias("text"))
    scored = whole.mapInArrow(score, f"doc {whole.schema['doc'].dataType.simpleString()}, score double")
    return scored.select("doc", F.coalesce(held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark, base: str) -> DataFrame:
    """Toxicity of every text of the table ``documents``, learnt from the table ``labels``."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet")).select("doc.doc_id", "held_out", "score", "predicted")
