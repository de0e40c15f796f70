"""Periodic runs of words: stretches in which a passage repeats at once, found in n log n comparisons.

A run with period q has words q apart that are equal all along, so it meets every grid of step q: for each q only the
grid's points are extended to both sides.  How far two places agree is answered by a difference cover: any two places
reach sampled ones after the same few words, which are compared one by one; only sampled suffixes are sorted, and a
sparse table over their common prefixes gives the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm import arrays

#: A perfect difference set: each difference modulo COVER occurs once between two of its numbers.
COVER, SAMPLED = 21, np.array([3, 6, 7, 12, 14])
#: Grid points that are looked at together.
POINTS = 1 << 20

_first = np.zeros(COVER, np.int64)
for _x in SAMPLED:
    _first[(SAMPLED - _x) % COVER] = _x
#: Steps after which places with these remainders are both sampled.
STEPS = (_first[(np.arange(COVER) - np.arange(COVER)[:, None]) % COVER] - np.arange(COVER)[:, None]) % COVER
STEPS[np.arange(COVER), np.arange(COVER)] = ((SAMPLED - np.arange(COVER)[:, None]) % COVER).min(axis=1)


class Extensions:
    """Common lengths of suffixes of ``words``, in which ``stops`` are places of values that occur once."""

    def __init__(self, words: np.ndarray, stops: np.ndarray):
        self.words, self.stops = words, stops

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from a and b on, up to ``most``."""
        out, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(open_):
            at = out[open_]
            open_ = open_[self.words[a[open_] + at] == self.words[b[open_] + at]]
            out[open_] += 1
            open_ = open_[out[open_] < most[open_]]
        return out

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from a and b on; both lie between the same stops."""
        most = STEPS[a % COVER, b % COVER]
        out = self._compare(a, b, most)
        far = np.flatnonzero(out == most)
        if len(far):
            rank, prefixes, places = self._sorted_samples(np.unique(np.searchsorted(self.stops, a[far])))
            i, j = (rank[np.searchsorted(places, x[far] + most[far])] for x in (a, b))
            low, high = np.minimum(i, j) + 1, np.maximum(i, j)
            level = np.frexp((high - low + 1).astype(float))[1] - 1
            whole = np.minimum(prefixes[level, low], prefixes[level, high - (1 << level) + 1]) * COVER
            out[far] += whole
            out[far] += self._compare(a[far] + out[far], b[far] + out[far], np.full(len(far), COVER))
        return out

    def _sorted_samples(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of the sampled suffixes in the parts that end with these stops, a sparse table of the blocks that neighbours share, and the places."""
        begins, ends = self.stops[parts - 1] + 1, self.stops[parts] + 1
        sizes = ends - begins
        places = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        places = places[np.isin(np.arange(COVER), SAMPLED)[places % COVER]]
        # The last block of a part holds its stop, which makes it unique.
        names = np.zeros(len(places), np.uint64)
        for k in range(COVER):
            names = (names ^ self.words[np.minimum(places + k, len(self.words) - 1)]) * arrays.FACTORS[0]
            names ^= names >> np.uint64(29)
        ranks = [np.unique(names, return_inverse=True)[1].astype(np.int64)]
        following = [np.minimum(np.searchsorted(places, places + COVER), len(places) - 1)]
        while ranks[-1].max() + 1 < len(places):
            ranks.append(np.unique(ranks[-1] * len(places) + ranks[-1][following[-1]], return_inverse=True)[1].astype(np.int64))
            following.append(following[-1][following[-1]])
        order = np.argsort(ranks[-1])
        shared, i, j = np.zeros(len(places), np.int64), order[:-1], order[1:]
        for k in range(len(ranks) - 2, -1, -1):
            same = ranks[k][i] == ranks[k][j]
            shared[1:][same] += 1 << k
            i, j = np.where(same, following[k][i], i), np.where(same, following[k][j], j)
        table = [shared]
        while 2 << (len(table) - 1) <= len(places):
            last, step = table[-1], 1 << (len(table) - 1)
            table.append(np.minimum(last, np.append(last[step:], last[-step:])))
        return ranks[-1], np.array(table), places


def grid_points(sizes: np.ndarray, least: int):
    """(text, q, point) in parts: places q apart that some run with period q of each text must hold both of."""
    kinds = sizes // 2
    texts = np.repeat(np.arange(len(sizes)), kinds)
    periods = np.arange(kinds.sum()) - np.repeat(np.cumsum(kinds) - kinds, kinds) + 1
    step = np.maximum(periods, least - periods)
    counts = np.maximum((sizes[texts] - periods - 1) // step + 1, 0)
    ends = np.cumsum(counts)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + POINTS, "right")))
        some, own = slice(begin, end), counts[begin:end]
        number = np.arange(ends[end - 1] - before) - np.repeat(ends[some] - own - before, own)
        yield np.repeat(texts[some], own), np.repeat(periods[some], own), number * np.repeat(step[some], own)
        begin = end


def periodic_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run of at least ``least`` words and two periods, in this order.

    ``words`` holds the word hashes of all texts end to end, ``sizes`` their numbers."""
    firsts = np.cumsum(sizes) - sizes
    stops = np.append(firsts, len(words)) + np.arange(len(sizes) + 1)
    line = np.empty(len(words) + len(stops), np.uint64)
    line[stops] = arrays.mix(np.arange(1, len(stops) + 1, dtype=np.uint64) << np.uint64(32))
    line[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = words
    onward, back = Extensions(line, stops), Extensions(line[::-1], (len(line) - 1 - stops)[::-1])
    found = [np.zeros((4, 0), np.int64)]
    for text, period, point in grid_points(sizes, least):
        place = stops[text] + 1 + point
        same = np.flatnonzero(line[place] == line[place + period])
        if len(same):
            text, period, place = text[same], period[same], place[same]
            right = onward.lengths(place, place + period)
            left = back.lengths(len(line) - place, len(line) - place - period)
            length = left + right + period
            some = length >= np.maximum(least, 2 * period)
            found.append(np.unique(np.stack((text, place - left - stops[text] - 1, length, period))[:, some], axis=1))
    text, start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # One stretch has several periods, of which the smallest counts.
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, start, length, period = (x[first] for x in (text, start, length, period))
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc, n_words, runs, collapsed): each row of ``docs`` (text and any other columns) as a struct, and its periodic runs.

    A run (start, length, period) is a stretch of at least ``least`` words and two periods in which words a period
    apart are equal, as long as it goes; its period is the smallest one.  ``runs`` lists them by start, then period.
    ``collapsed`` has the words left, joined by one space, when each run keeps its first period only.  ASCII white space
    separates words; a null, empty or blank text has no words, no runs and an empty rest.  Equal rows stay apart."""
    kind = docs.select(F.struct(*docs.columns).alias("doc"))

    def find(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.flat_bytes(part.column("text"))
                begins, ends, own = arrays.word_ranges(data, offsets)
                sizes = np.bincount(own, minlength=part.num_rows)
                text, start, length, period = periodic_runs(arrays.range_hashes(data, begins, ends), sizes, least)
                firsts = np.cumsum(sizes) - sizes
                cover = np.zeros(len(begins) + 1, np.int64)
                np.add.at(cover, firsts[text] + start + period, 1)
                np.add.at(cover, firsts[text] + start + length, -1)
                kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
                # Each word takes the white space after it along, as a space, but for the last one of a text.
                more = np.append(own[kept][1:] == own[kept][:-1], False)[:len(kept)]
                marks = np.zeros(len(data) + 2, np.int64)
                np.add.at(marks, begins[kept], 1)
                np.add.at(marks, ends[kept] + more, -1)
                taken = np.cumsum(marks)[:len(data)] > 0
                rest = np.where(arrays.WHITE[data], np.uint8(32), data)[taken]
                bounds = np.concatenate(([0], np.cumsum(taken)))[offsets]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                places = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes), pa.ListArray.from_arrays(places, runs), arrays.binary_rows(rest, bounds).cast(pa.string())],
                                                 ["doc", "n_words", "runs", "collapsed"])

    return kind.select("doc", F.col("doc.text").cast("string").alias("text")).mapInArrow(
        find, f"doc {kind.schema['doc'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
