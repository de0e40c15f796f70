"""Texts of an Arrow batch as flat numpy arrays: word and character shingle
hashes, bucket minima, and slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for the arrays made from a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                     0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x2127599BF4325C37], np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each; one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, with the offset of each row and the end; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums, and the inverse powers that free a range from its position."""
    size = 1 << max(10, int(len(data)).bit_length())
    if size not in _powers:
        _powers.clear()
        ones = np.full(size, _BASE, np.uint64)
        backs = np.full(size, _BASE_INVERSE, np.uint64)
        ones[0] = backs[0] = 1
        _powers[size] = np.cumprod(ones), np.cumprod(backs)
    up, down = _powers[size]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal bytes give equal hashes wherever they stand."""
    sums, down = _prefix_hashes(data)
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; ASCII white space and the ends of rows separate words."""
    word = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) if len(data) else word
    begins = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate((word[1:], [False])) if len(data) else word
    return begins, np.flatnonzero(word & (~after | edge[1:])) + 1


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and its row."""
    begins, ends = word_edges(data, offsets)
    return begins, ends, np.searchsorted(offsets, begins, "right") - 1


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words (ASCII white space separates), and their rows.

    A row with fewer words has all of them as one shingle; one without words has none."""
    begins, ends, rows = word_ranges(data, offsets)
    words = range_hashes(data, begins, ends)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    full = np.flatnonzero(rows[width - 1:] == rows[:len(rows) - width + 1]) if len(rows) >= width else np.zeros(0, int)
    hashes = np.zeros(len(full), np.uint64)
    for k in range(width):
        hashes += words[full + k] * FACTORS[k]
    short = np.flatnonzero((counts > 0) & (counts < width))
    firsts = np.cumsum(counts)[short] - counts[short]
    rest = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        there = counts[short] > k
        rest[there] += words[firsts[there] + k] * FACTORS[k]
    hashes, where = np.concatenate((hashes, rest)), np.concatenate((rows[full], short))
    order = np.argsort(where, kind="stable") if len(short) else slice(None)
    return mix(hashes[order]), where[order]


def byte_shingles(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` characters inside each range, and the ranges' numbers; a shorter range is one shingle, an empty one none.

    UTF-8 continuation bytes begin no shingle, so that a run covers whole characters.  Ranges are in order and don't overlap."""
    pattern, lengths = np.full(2 * len(begins) + 1, -1), np.zeros(2 * len(begins) + 1, np.int64)
    pattern[1::2], lengths[1::2] = np.arange(len(begins)), ends - begins
    lengths[::2] = np.append(begins, len(data)) - np.concatenate(([0], ends))
    own = np.repeat(pattern, lengths)
    heads = np.flatnonzero(((data & 0xC0) != 0x80) & (own >= 0))
    rows = own[heads]
    stops = ends[rows]
    if len(heads) > width:
        whole = rows[width:] == rows[:-width]
        stops[:-width] = np.where(whole, heads[width:], stops[:-width])
    # The last full run of a range ends with it; shorter rests count only where they are the whole range.
    size = np.bincount(rows, minlength=len(begins))
    place = np.arange(len(heads)) - (np.cumsum(size) - size)[rows]
    take = (place == 0) | (place <= size[rows] - width)
    return range_hashes(data, heads[take], stops[take]), rows[take]


def distinct_by_row(hashes: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in ascending order, and the offsets of the rows."""
    bounds = np.searchsorted(rows, np.arange(count + 1))
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate(([0], np.cumsum(np.bincount(rows[new], minlength=count))))


def bucket_minima(hashes: np.ndarray, rows: np.ndarray, count: int, buckets: int) -> np.ndarray:
    """For each row and bucket the least hash among those that fall into the bucket.

    Empty buckets copy a filled one, chosen by a fixed random probe sequence, so that two rows agree in
    each bucket with the probability of their Jaccard similarity.  Rows without hashes stay at the maximum."""
    out = np.full(count * buckets, np.iinfo(np.uint64).max, np.uint64)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    np.minimum.at(out, rows * buckets + bucket.astype(np.int64), hashes * np.uint64(_BASE))
    return _fill(out, count, buckets)


def _fill(out: np.ndarray, count: int, buckets: int) -> np.ndarray:
    filled = out != np.iinfo(np.uint64).max
    some = np.repeat(filled.reshape(count, buckets).any(axis=1), buckets)
    cells, source = np.flatnonzero(~filled & some), out.copy()
    probe = 0
    while len(cells):
        probe += 1
        own = (cells % buckets).astype(np.uint64)
        at = cells - cells % buckets + (mix(own * np.uint64(_BASE) + np.uint64(probe)) % np.uint64(buckets)).astype(np.int64)
        found = filled[at]
        out[cells[found]] = source[at[found]]
        cells = cells[~found]
    return out.reshape(count, buckets)


def characters(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 ``data``, and where the ranges begin and end among them."""
    rest = (data & 0xC0) == 0x80
    if not rest.any():
        return data, begins, ends
    codes, more = data.astype(np.uint32), np.ones(len(data), bool)
    for k in (1, 2, 3):
        more = more[:len(rest[k:])] & rest[k:]
        codes[:len(more)] += (data[k:].astype(np.uint32) << np.uint32(8 * k)) * more
    before = np.concatenate(([0], np.cumsum(~rest)))
    return codes[~rest], before[begins], before[ends]


def run_minima(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int, buckets: int) -> np.ndarray:
    """``bucket_minima`` of the runs of ``width`` characters inside each range; ranges are in order and hold one run at least."""
    hashes = codes[:len(codes) - width + 1].astype(np.uint64)
    for k in range(1, width):
        hashes *= np.uint64(_BASE)
        hashes += codes[k:len(codes) - width + 1 + k]
    hashes ^= hashes >> np.uint64(29)
    hashes *= FACTORS[0]
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTORS[1]
    # Runs that cross the end of a range go to a row of their own, which is dropped.
    rows, lengths = np.full(2 * len(begins) + 1, len(begins) * buckets), np.zeros(2 * len(begins) + 1, np.int64)
    stops = ends - width + 1
    rows[1::2], lengths[1::2] = np.arange(len(begins)) * buckets, stops - begins
    lengths[::2] = np.append(begins, len(hashes)) - np.concatenate(([0], stops))
    cells = np.repeat(rows, lengths)
    cells += (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).view(np.int64)
    out = np.full((len(begins) + 1) * buckets, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(out, cells, hashes)
    return mix(_fill(out[:-buckets], len(begins), buckets))


def binary_rows(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """An Arrow binary column: the rows of a matrix, or the ranges of a flat array."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * (values.shape[1] if values.ndim > 1 else 1)
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])
