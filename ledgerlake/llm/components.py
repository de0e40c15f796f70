"""Connected components of links between ids, and exact resolution of
candidate groups whose members are sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.session import checkpoint_root, stored

BLOCK_ITEMS = 1 << 19


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (a, b): the smallest id reachable, itself included.

    Alternates two steps until nothing changes: each id's larger neighbours move to its smallest one, then its
    smaller neighbours do.  Every round is checkpointed, so a lost executor costs one round at most, and no
    list of neighbours is ever gathered: hubs meet in partial minima and in joins that adaptive execution splits.
    Links with a null end or between equal ids are ignored."""
    checkpoint_root(links.sparkSession)
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where(
        "a is not null and b is not null and a <> b").distinct().checkpoint()
    seen = None
    while True:
        mark = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            return tree.select("node", F.col("low").alias("component")).union(
                tree.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = mark
        both = tree.union(tree.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("hub"))
        tree = both.join(least, "node").where("low > node").select(
            F.col("low").alias("node"), F.least("node", "hub").alias("low"))
        least = tree.groupBy("node").agg(F.min("low").alias("hub"))
        tree = tree.join(least, "node").select(F.explode(F.array(F.struct(F.col("node"), F.col("hub").alias("low")),
                                                                 F.struct(F.col("low").alias("node"), F.col("hub").alias("low")))).alias("x")
                                               ).select("x.*").where("node <> low").distinct().checkpoint()


def bucket_links(keys: DataFrame) -> DataFrame:
    """(a, b): every id tied to the smallest id that shares one of its ``key`` values; columns (key, id).

    Few keys are shared, so their minima are the hashed side and the many keys needn't be sorted.  They are stored,
    so that the join has an exchange on both sides and can split a hot key."""
    least = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high").checkpoint()
    return keys.join(least.hint("shuffle_hash"), "key").where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def spread(members: DataFrame) -> DataFrame:
    """Rows (id, cluster, part): which parts of which cluster each member of ``members`` (id, cluster, items) takes part in.

    A cluster whose sets hold more than BLOCK_ITEMS items is cut into blocks, and each pair of blocks is a
    part of its own, so that any two members meet in one part and no part outgrows a task."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("items") / BLOCK_ITEMS).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    part = F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    return members.join(blocks, "cluster").select("id", "cluster", F.explode(part).alias("part"))


def linked_sets(sets: list[np.ndarray], alike: Callable[[int, np.ndarray], np.ndarray], num: int, den: int) -> np.ndarray:
    """For each set the index of the first one that is reachable over links, where ``den`` x intersection >= ``num`` x union.

    A breadth-first walk: each set meets only those that are not reached yet and that ``alike`` lets through."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(int(flat.max()) + 1 if len(flat) else 1, bool)
    label, free = np.full(len(sets), -1), np.arange(len(sets))
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root], queue = root, [root]
        free = free[free != root]
        while queue and len(free):
            x = queue.pop()
            near = free[(sizes[free] * den >= sizes[x] * num) & (sizes[x] * den >= sizes[free] * num)]
            near = near[alike(x, near)] if len(near) else near
            if not len(near):
                continue
            mark[flat[offsets[x]:offsets[x + 1]]] = True
            index = np.concatenate([flat[offsets[y]:offsets[y + 1]] for y in near])
            both = np.add.reduceat(mark[index].astype(np.int64), np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
            mark[flat[offsets[x]:offsets[x + 1]]] = False
            hit = near[both * den >= num * (sizes[near] + sizes[x] - both)]
            label[hit] = root
            queue += hit.tolist()
            free = free[label[free] < 0]
    return label


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one (cluster, part) at a time, from batches sorted by these columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in ("cluster", "part")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and tuple(keys[:, a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(keys[:, a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def whole_parts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Many small (cluster, part) groups at a time, with their sizes: about ``least`` rows, or one larger group.  Batches are sorted by these columns."""
    held: list[pa.RecordBatch] = []
    size, wanted = 0, least
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.num_rows
        if not size or (batch is not None and size < wanted):
            continue
        rows = pa.Table.from_batches(held)
        keys = np.stack([rows.column(k).to_numpy() for k in ("cluster", "part")])
        cuts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [size] if batch is None else []))
        begin = 0
        while begin < len(cuts) - 1:
            end = max(begin + 1, int(np.searchsorted(cuts, cuts[begin] + least, "right")) - 1)
            yield rows.slice(int(cuts[begin]), int(cuts[end] - cuts[begin])), np.diff(cuts[begin:end + 1]).astype(np.int64)
            begin = end
        # The last group may go on; if it fills all that is held, twice as much is read before the next look.
        held = rows.slice(int(cuts[-1])).to_batches()
        size -= int(cuts[-1])
        wanted = max(least, 2 * size)


def resolve(sets: DataFrame, alike: Callable[[list[bytes], np.ndarray], Callable[[int, np.ndarray], np.ndarray]], num: int, den: int) -> DataFrame:
    """Links (a, b) that join exactly the sets whose Jaccard similarity is ``num / den`` or more, a tree per component.

    ``sets``: id, cluster, part, items (sorted 64-bit hashes), sketch.  ``alike`` gets a part's sketches and
    set sizes, and returns the cheap filter that precedes the exact comparison."""
    def walk(batches):
        for rows in by_part(batches):
            order = np.argsort(ids := rows.column("id").to_numpy())
            items, sketches = rows.column("items").to_pylist(), rows.column("sketch").to_pylist()
            sets = [np.frombuffer(items[i], np.uint64) for i in order]
            label = linked_sets(sets, alike([sketches[i] for i in order], np.array([len(s) for s in sets])), num, den)
            ids = ids[order]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], ["a", "b"])

    return sets.repartition("cluster", "part").sortWithinPartitions("cluster", "part").mapInArrow(walk, "a long, b long").where("a <> b")


class Sieve:
    """A bitmap of fixed size that lets through every id it was built from, and few others.

    It goes to all tasks, whatever the size of the data, and spares a shuffle of the texts that a join would drop."""

    BITS = 1 << 25

    def __init__(self, ids: DataFrame, column: str):
        place = F.pmod(F.col(column), F.lit(self.BITS)) + 1
        rows = ids.select(place.alias("x")).groupBy(F.bitmap_bucket_number("x").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("x")).alias("bits")).where("k is not null").collect()
        bits = np.zeros((self.BITS // 32768, 4096), np.uint8)
        for row in rows:
            bits[row.k - 1] = np.frombuffer(row.bits, np.uint8)
        self.bits = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    def passes(self, ids: np.ndarray) -> np.ndarray:
        at = ids % self.BITS
        return (self.bits.value[at >> 3] >> (at & 7) & 1).astype(bool)
