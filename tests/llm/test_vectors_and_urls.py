"""Vector searches against brute force, and URL verdicts, on small rows made up for the tests."""

import numpy as np

from ledgerlake.llm import urls, vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, id STRING, cluster STRING"


def data(spark, odd=True):
    draw = np.random.default_rng(1)
    x = np.concatenate([c + draw.normal(size=(60, 16)) * s for c, s in zip(draw.normal(size=(8, 16)) * 3, [0.1, 0.3, 0.5, 0.8] * 2)])
    x = np.concatenate((x, x[:3])).astype(np.float32)
    rows = [(i, v.tolist(), i % 2, "a", None) for i, v in enumerate(x)]
    n = len(rows)
    strange = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, []]
    return x.astype(float), spark.createDataFrame(rows + [(n + k, v, 0, "a", None) for k, v in enumerate(strange)] + [(n + 9, x[0].tolist(), None, "a", None)], SCHEMA)


def test_links_of_vectors_equal_brute_force(spark):
    x, table = data(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(linked, False)
    rows = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    got = np.array([rows[i].n_links for i in range(len(x))])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.95 * linked.sum()
    assert all(r.n_links == 0 and r.kept for i, r in rows.items() if i >= len(x))


def test_neighbours_are_found(spark):
    x, table = data(spark)
    rows = vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
    hits = []
    for q in range(0, len(x), 20):
        scores = x[q] @ x.T
        scores[q] = -np.inf
        hits.append(len(set(np.lexsort((np.arange(len(x)), -scores))[:10]) & set(found[q])) / 10)
        assert len(found[q]) == 10 and q not in found[q]
    assert np.mean(hits) >= 0.9


def test_queries_in_small_tight_groups_find_enough(spark):
    draw = np.random.default_rng(2)
    groups = [c + draw.normal(size=(5, 16)) * 1e-6 for c in draw.normal(size=(12, 16)) * 9]
    x = np.concatenate((*groups, draw.normal(size=(2400, 16))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = vectors.nearest_neighbours(table, table.where("vec_id < 60")).groupBy("query_id").count().collect()
    assert len(found) == 60 and {r["count"] for r in found} == {20}


def test_the_search_widens_until_it_finds_enough():
    x = np.random.default_rng(4).normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    lists = vectors.Lists(x, 300, 12, 4)
    lists.tune(x, lambda rows, query: rows, 20, 0.97)
    held, opened = np.zeros((2, len(x), 300), bool)
    held[lists.chosen(x, lists.copy_ratio, vectors.COPIES)] = True
    opened[lists.chosen(x, lists.search_ratio, lists.beam)] = True
    truth = np.argsort(-(x @ x.T), axis=1)[:, :21]
    assert np.mean([(held[t] & o).any(axis=1).mean() for t, o in zip(truth, opened)]) >= 0.95


def test_empty_vector_tables(spark):
    _, table = data(spark)
    assert vectors.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0
    assert vectors.nearest_neighbours(table.where("vec_id < 0"), table).count() == 0


def test_url_rules_and_learnt_verdicts(spark):
    given = ["http://A.Example.com/en/1", "https://www.example.com/en/2?x=1", "http://x.net/fr/", "http://shop.com", "http://shop.com/", None, "no scheme/en/", "http://notexample.org/a", ""]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(given)], "page_id BIGINT, url STRING, host STRING")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages).collect()}
    assert got == {0: ("a.example.com", "/en/1", "example.com/en/"), 1: ("www.example.com", "/en/2", "www.example.com/en/"), 2: ("x.net", "/fr/", "net/fr/"),
                   3: ("shop.com", "", None), 4: ("shop.com", "/", "com/"), 5: ("", "", None), 6: ("", "", None), 7: ("notexample.org", "/a", None), 8: ("", "", None)}
    bad = [f"http://win{i}.bets.io/{i}{i}{i}?a=1&b={i}&c=2" for i in range(300)]
    good = [f"https://journal.org/articles/{'abcdefgh'[i % 8]}/page-{'xyz'[i % 3]}{i}" for i in range(300)]
    labelled = spark.createDataFrame([(u, "block") for u in bad[:200]] + [(u, "allow") for u in good[:200]], "url STRING, verdict STRING")
    fresh = spark.createDataFrame([(i, u) for i, u in enumerate(bad[200:] + good[200:])], "page_id BIGINT, url STRING")
    right = [(r.verdict == "block") == (r.page_id < 100) for r in urls.judge_urls(fresh, rules=(), labelled=labelled).collect()]
    assert sum(right) >= 0.95 * len(right)
    assert urls.judge_urls(pages.where("page_id < 0")).count() == 0
