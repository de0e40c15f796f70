"""The tree of shared conversation beginnings, and what storing or computing each beginning once would save.

Every turn becomes a code of 16 bytes, so that a conversation is a path whose byte order is the order of a walk through
the tree.  Equal paths collapse; the others are sorted over all tasks and cut into shards.  A shard writes its part of
the tree as balanced parentheses.  A range min-max tree over their excess finds the parenthesis that closes a node,
which delimits its subtree; ranks and running sums over the sequence then give leaves, members and savings.  Nodes on
the spines between two shards are open on a side: their sums are partial, and merge by the path's digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.components import stored

#: Bytes of a turn's code: a digest of role and text, then the text's length.
DIGEST, CODE = 12, 16
#: Ids that are joined to text at once, and codes that a shard holds, about.
IDS, SHARD_CODES = 4096, 1 << 19
NODE = "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, paid long, once long, ends string"


class MinTree:
    """Minima of aligned blocks of 1, 2, 4, ... values, for many searches at once."""

    def __init__(self, values: np.ndarray):
        top = np.iinfo(values.dtype).max
        self.levels = [np.append(values, np.full(-len(values) % 2, top, values.dtype))]
        while len(self.levels[-1]) > 1:
            half = self.levels[-1].reshape(-1, 2).min(axis=1)
            self.levels.append(np.append(half, np.full(len(half) % 2 if len(half) > 1 else 0, top, values.dtype)))

    def first_below(self, begins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each begin the first place from there on whose value is under the bound; there must be one."""
        at, level, open_ = begins.copy(), np.zeros(len(begins), np.int64), np.arange(len(begins))
        for k, values in enumerate(self.levels):  # up, while the rest of the block holds no such value
            hit = values[np.minimum(at[open_], len(values) - 1)] < bounds[open_]
            level[open_[hit]] = k
            open_ = open_[~hit]
            odd = at[open_] & 1 == 1
            again = open_[odd]
            at[again] += 1
            # The next block begins a pair, which the level above looks at as a whole.
            at[open_] >>= 1
            if not len(open_):
                break
        for k in range(int(level.max(initial=0)), 0, -1):  # down, into the first half that holds one
            down = np.flatnonzero(level >= k)
            at[down] *= 2
            at[down] += self.levels[k - 1][at[down]] >= bounds[down]
        return at

    def least(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The minimum of each range [begin, end); no range is empty."""
        begins, ends = begins.copy(), ends.copy()
        out = np.full(len(begins), np.iinfo(self.levels[0].dtype).max, self.levels[0].dtype)
        for values in self.levels:
            some = np.flatnonzero((begins < ends) & (begins & 1 == 1))
            out[some] = np.minimum(out[some], values[begins[some]])
            begins[some] += 1
            some = np.flatnonzero((begins < ends) & (ends & 1 == 1))
            ends[some] -= 1
            out[some] = np.minimum(out[some], values[ends[some]])
            begins >>= 1
            ends >>= 1
        return out


def shared_turns(path: bytes, other: bytes) -> int:
    """How many turns two paths begin with in common."""
    most = min(len(path), len(other)) // CODE
    a, b = (np.frombuffer(p, np.uint8, most * CODE).reshape(-1, CODE) for p in (path, other))
    differ = (a != b).any(axis=1)
    return int(np.argmax(differ)) if differ.any() else most


def shard_nodes(paths: list[bytes], members: np.ndarray, least: np.ndarray, ends: list[str], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard, whose distinct ``paths`` are sorted.

    ``members`` counts the conversations with each path, ``least`` is their smallest id, ``ends`` their digest.
    ``before`` and ``after`` are the turns shared with the neighbouring paths outside, -1 if there is none."""
    depth = np.array([len(p) // CODE for p in paths])
    shared = np.array([-1, *map(shared_turns, paths[:-1], paths[1:])])
    opened = depth - shared
    last = np.cumsum(opened) - 1  # preorder number of each path's own node
    count = int(opened.sum())
    row = np.repeat(np.arange(len(paths)), opened)
    level = np.arange(count) - (last - depth)[row]
    # A path closes what it doesn't share with the one before, then opens its own nodes; the end closes the rest.
    closed = np.concatenate(([0], depth[:-1] - shared[1:], [depth[-1] + 1]))
    signs = np.repeat(np.tile(np.array([-1, 1]), len(paths) + 1)[:-1], np.stack((closed, np.append(opened, 0)), axis=1).ravel()[:-1])
    places = np.flatnonzero(signs == 1)
    excess = np.cumsum(signs)
    close = MinTree(excess).first_below(places, excess[places])
    node = np.arange(count)
    end = node + (close - places + 1) // 2

    def inside(values):
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[end] - sums[node]

    own, smallest = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    own[last], smallest[last] = members, least
    convs = inside(own)
    new = np.ones(count, bool)
    new[:before + 1] = False  # the shard's first path goes down from the root
    pairs = signs[places + 1] == -1
    if after == depth[-1]:
        pairs[last[-1]] = False  # its children lie in the next shard
    text = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, CODE)[:, DIGEST:].copy().view(">u4").ravel().astype(np.int64)
    turns = np.concatenate(([0], np.cumsum(depth)[:-1]))
    inner = level > 0
    size = np.zeros(count, np.int64)
    size[inner] = text[turns[row[inner]] + level[inner] - 1]
    # A node's parent is the last node before it that lies one level higher.
    order = np.argsort(level, kind="stable")
    ranked = level[order] * count + order
    parent = np.where(inner, order[np.searchsorted(ranked, (level - 1) * count + node) - 1], -1)
    children = np.bincount(parent[new & inner], minlength=count)

    spine = np.zeros(count, bool)
    spine[:before + 1] = True
    line = last[-1]
    for _ in range(depth[-1] - after):
        line = parent[line]
    while after >= 0 and line >= 0:
        spine[line], line = True, parent[line]
    keys: list[bytes | None] = [None] * count
    for k in np.flatnonzero(spine):
        keys[k] = hashlib.sha256(paths[row[k]][:int(level[k]) * CODE]).digest()
    smallest = MinTree(smallest).least(node, end)
    ended: list[str | None] = [None] * count
    for k, digest in zip(last.tolist(), ends):
        ended[k] = digest
    known = inner & ~spine[parent]
    waiting = [keys[p] if w else None for p, w in zip(parent.tolist(), (inner & ~known).tolist())]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(waiting, pa.binary()), pa.array(level), pa.array(smallest), pa.array(smallest[parent], mask=~known),
                                       pa.array(convs), pa.array(children), pa.array(inside(pairs)), pa.array(inside(convs * size)), pa.array(inside(new * size)), pa.array(ended, pa.string())],
                                      ["key", "parent_key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "paid", "once", "ends"])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(path, members, conv_id, ends) of each distinct path of ``conversations`` (conv_id, turns)."""
    part = lambda turn, name: F.coalesce(turn.getField(name).cast("string"), F.lit(""))
    length = lambda turn, name: F.lpad(F.hex(F.octet_length(part(turn, name))), 8, "0")
    code = lambda turn: F.concat(F.substring(F.md5(F.concat(length(turn, "role"), part(turn, "role"), part(turn, "text"))), 1, 2 * DIGEST), length(turn, "text"))
    path = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array()), code), ""))
    rows = conversations.where("conv_id is not null").select(path.alias("path"), F.col("conv_id").cast("long").alias("conv_id"))
    # Ids are joined to text piece by piece, so that no task holds those of a path that many conversations share.
    pieces = rows.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(F.sort_array(F.collect_set("conv_id")).alias("ids"))
    pieces = pieces.select("path", "piece", F.size("ids").cast("long").alias("members"), F.col("ids")[0].alias("conv_id"), F.array_join("ids", ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]):
        held = None
        for batch in batches:
            done = []
            for path, members, conv_id, text in zip(*(batch.column(c).to_pylist() for c in ("path", "members", "conv_id", "text"))):
                if held and held[0] == path:
                    held[1] += members
                    held[3].update(b"," + text.encode())
                else:
                    done += [held] if held else []
                    held = [path, members, conv_id, hashlib.sha256(text.encode())]
            yield _ended(done)
        if held:
            yield _ended([held])

    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(digest, "path binary, members long, conv_id long, ends string")


def _ended(rows: list) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2)), pa.array([r[3].hexdigest() for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["path", "members", "conv_id", "ends"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ends_sha256), one row per node of the tree.

    ``conversations`` has conv_id and turns, an array of structs with role and text, and any other columns.  A node of
    depth d stands for all conversations that begin with the same d turns; conv_id is their smallest id, and that of the
    parent node follows (null at the root).  saved_bytes sums (n_convs - 1) times the UTF-8 bytes of the last text over
    the node's subtree.  ends_sha256 is the digest of the ids, in order and joined by commas, of the conversations that
    end with the node.

    A null role or text counts as empty, null turns as none; a conversation without turns belongs to the root alone.
    Rows without an id are left out, repeated ones count once.  Without rows there is no node."""
    paths = stored(conversation_paths(conversations), "prefix_tree").repartitionByRange("path").sortWithinPartitions("path")
    # Sorted once and kept, so that all later steps see the same shards.
    paths = paths.checkpoint()

    def edges(batches):
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column("path")[0].as_py() if first is None else first
                last = batch.column("path")[-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first], pa.binary()), pa.array([last], pa.binary())], ["part", "first", "last"])

    def compare(batches):
        before = None
        for batch in batches:
            for part, first, last in zip(*(batch.column(c).to_pylist() for c in ("part", "first", "last"))):
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([-1 if before is None else shared_turns(before, first)])], ["part", "shared"])
                before = last

    # One row per partition meets here; only two numbers of each reach the driver.
    ordered = paths.select("path").mapInArrow(edges, "part long, first binary, last binary").repartition(1).sortWithinPartitions("part")
    shared = [tuple(row) for row in ordered.mapInArrow(compare, "part long, shared long").collect()]
    outside = {part: (own, after) for (part, own), (_, after) in zip(shared, [*shared[1:], (None, -1)])}

    def encode(batches):
        before, end = outside.get(TaskContext.get().partitionId(), (-1, -1))
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "members", "conv_id", "ends"))):
                if size >= SHARD_CODES:
                    after = shared_turns(held[-1][0], row[0])
                    yield _shard(held, before, after)
                    held, size, before = [], 0, after
                held.append(row)
                size += len(row[0]) // CODE + 1
        if held:
            yield _shard(held, before, end)

    nodes = stored(paths.mapInArrow(encode, NODE), "prefix_tree")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "paid", "once")]
    merged = nodes.where("key is not null").groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                                               F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends").alias("ends"))
    merged = stored(merged, "prefix_tree")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = nodes.where("key is null").unionByName(merged).join(parents, "parent_key", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                        (F.col("paid") - F.col("once")).alias("saved_bytes"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _shard(rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    paths, members, least, ends = zip(*rows)
    return shard_nodes(list(paths), np.array(members), np.array(least), list(ends), before, after)
