"""What byte-level BPE encoders share: vocabulary files, the table of pairs that merge, and cutting texts into
pieces that encode on their own."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable

import numpy as np
import regex

#: The split pattern published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space; Python's own class also holds the separators U+001C to U+001F, which the encoders treat as symbols.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
#: A space beside other white space or at an end; every other space begins a piece.
LOOSE = re.compile(r" (?=\s|\Z)|(?<=\s) |\A ")
#: Distinct pieces that a Python worker remembers; when full it starts afresh.
REMEMBERED = 400_000
NEVER = np.int64(1 << 40)


def _letters() -> list[str]:
    """How JSON vocabularies write each byte: printing ones as themselves, the others as the characters from U+0100 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(other)) for b in range(256)]


LETTERS = _letters()


class Pairs:
    """Which two adjacent tokens merge, at which rank, into which token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.merged = keys[order], rank[order].astype(np.int64), merged[order].astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NEVER if the pair doesn't merge; a negative token merges with none) and merged token."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], NEVER), self.merged[at]


def read_ranks(path: str) -> tuple[list[bytes], Pairs, np.ndarray]:
    """Tokens by id, pairs, and the id of each byte, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    splits = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    left, right, merged = np.array(splits, np.int64).T
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens, Pairs(left, right, merged, merged), np.array([ranks[bytes([b])] for b in range(256)], np.int64)


def read_merges(path: str) -> tuple[Pairs, np.ndarray, list[str]]:
    """Pairs, the id of each byte, and the special strings, from a JSON tokenizer of byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    vocabulary, merges = whole["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in whole["model"]["merges"]]
    left, right, merged = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).T
    return Pairs(left, right, np.arange(len(merges)), merged), np.array([vocabulary[c] for c in LETTERS], np.int64), [t["content"] for t in whole["added_tokens"]]


def pieces(text: str) -> list[str]:
    """Parts of a text that encode independently, mostly words with the space before them."""
    if LOOSE.search(text):
        return SPLIT.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else []


def remember(cache: dict, texts: list[list[str]], encode: Callable[[list[bytes]], list], join: Callable[[list], object]) -> None:
    """Put every piece of ``texts`` into ``cache``: ``encode`` gets the distinct new pre-tokens at once, ``join`` their results by piece."""
    if len(cache) > REMEMBERED:
        cache.clear()
    new = [piece for piece in set().union(*texts) if piece not in cache]
    split = [SPLIT.findall(piece) for piece in new]
    words = list(set().union(*split))
    found = dict(zip(words, encode([word.encode() for word in words])))
    cache.update(zip(new, (join([found[word] for word in own]) for own in split)))
