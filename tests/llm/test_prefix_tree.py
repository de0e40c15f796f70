"""The prefix tree against one that is built turn by turn."""

import hashlib
import random

import pytest

from ledgerlake.llm import prefix_tree

SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth STRING, path INT"


def by_hand(convs):
    nodes = {}
    for conv_id, turns in dict(convs).items():
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append((conv_id, len(turns)))
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in below if p}
        ends = ",".join(str(c) for c, n in sorted(members) if n == len(path))
        out.append((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members), sum(p[:-1] == path for p in nodes if p),
                    sum(p not in inner for p in below), sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1, 7, 1 << 19])
def test_nodes_equal_those_built_turn_by_turn(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD_CODES", shard)
    monkeypatch.setattr(prefix_tree, "IDS", 4)
    draw = random.Random(shard)
    # Made-up chat turns; few different ones, so that many beginnings are shared.
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["é", "hello", "", None, "ok ok"]))
    convs = [(k * 3 - 30, [turn() for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))]) for k in range(150)]
    convs += [(1000 + k, convs[5][1]) for k in range(40)] + [(5000, None), (5001, [("user", "x" * 3000)] * 60)]
    rows = [(*c, "d", 1) for c in convs + convs[:4]] + [(None, convs[0][1], "d", 1)]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(convs)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(empty).count() == 0
    assert [tuple(r)[:7] for r in prefix_tree.prefix_tree(spark.createDataFrame([(7, [], "d", 1)], SCHEMA)).collect()] == [(7, 0, None, 1, 0, 1, 0)]
