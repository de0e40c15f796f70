"""Shares of sources, whole copies and repeatability of the mix."""

from ledgerlake.llm import mixing


def rows(spark, sizes, repeat=1):
    docs = [(k, " w" * n, source, "x", 1) for k, (source, n) in enumerate(sizes)] * repeat
    return spark.createDataFrame(docs, "doc_id BIGINT, text STRING, source STRING, name STRING, size INT")


def shared(sizes, weights, most=3):
    """Targets by pouring out the excess again and again."""
    total, full = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return {**full, **targets}
        full |= over


def test_sources_come_near_their_targets(spark):
    sizes = [(("a", "b", "c", "d", None, "é")[k % 6 if k % 7 else 0], 3 + k * k % 97) for k in range(3000)]
    sizes += [("a", 5000), ("small", 7), ("empty", 0)]
    got = mixing.mix_sources(rows(spark, sizes)).collect()
    assert len(got) == len(sizes) and {r.doc_id: r.size for r in got} == {k: n for k, (_, n) in enumerate(sizes)}
    totals = {s: sum(n for source, n in sizes if source == s) for s, _ in sizes}
    names = sorted((s for s in totals if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    want = shared(totals, {s: k % 3 + 1 for k, s in enumerate(names)})
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * max(target, 1) and r.source_size == totals[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 3
    assert all(r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0) for r in got)


def test_each_document_has_the_same_chance(spark):
    sizes = [("a" if k % 2 else "b", 1 + k % 3) for k in range(2000)]
    docs, taken = rows(spark, sizes), [0, 0, 0]
    for seed in range(6):
        for r in mixing.mix_sources(docs, seed=seed).where("source = 'b'").collect():
            taken[r.size - 1] += r.taken / r.size
    # b weighs 2 of 3 and holds half of the words: every document comes 4/3 times on average.
    assert all(abs(n / 2000 - 4 / 3) < 0.06 for n in taken)


def test_reruns_repeated_rows_and_empty_tables(spark):
    docs = rows(spark, [("a", 5), ("a", 9), ("b", 3), (None, 4)] * 20, repeat=3)
    once, again = (sorted(map(tuple, mixing.mix_sources(docs.repartition(n)).drop("source").collect())) for n in (1, 5))
    assert once == again and len(once) == 240
    assert mixing.mix_sources(docs.where("false")).count() == 0
    nothing = spark.createDataFrame([(1, None, None), (None, "", "a")], "doc_id BIGINT, text STRING, source STRING")
    assert sorted(r.taken for r in mixing.mix_sources(nothing).collect()) == [0, 0]
