"""Operators on small hand-made rows, checked against brute force or
worked examples."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.codec import decode_public_code, encode_public_code
from ledgerlake.operators import history, merge
from ledgerlake.operators.dedupe import deduplicate, pick_per_key
from ledgerlake.operators.joins import HierarchyError, asof_best, hierarchy_levels
from ledgerlake.operators.ranking import distribution_ranks, stable_row_ids
from ledgerlake.operators.sampling import hash_sample, sample_n
from ledgerlake.operators.sequences import adjacent_pairs, capacity_batches, day_islands


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 9, day, hour, minute, tzinfo=dt.timezone.utc)


def test_deduplicate_keyed_and_whole_row(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "c"), (2, 5, "c"), (None, 1, "n")],
                               "k INT, v INT, s STRING")
    assert sorted(deduplicate(df, "k", "v desc").collect(), key=str) == sorted(
        [(1, 20, "b"), (2, 5, "c"), (None, 1, "n")], key=str)
    assert deduplicate(df).count() == 4
    once = deduplicate(df, ["k"], ["v"])
    assert sorted(deduplicate(once, ["k"], ["v"]).collect(), key=str) == sorted(once.collect(), key=str)


def test_pick_per_key_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), rng.randint(0, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k INT, t INT, s INT")
    w = Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("s").desc())
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert sorted(pick_per_key(df, ["k"], ["t", "s"]).collect()) == sorted(expected.collect())


def test_upsert_and_ordered_merge(spark):
    target = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (None, "z", 0)], "k INT, v STRING, purged INT")
    source = spark.createDataFrame([(2, "B", 1), (3, "C", 0), (4, "D", 1)], "k INT, v STRING, purged INT")
    up = merge.upsert(target, source, ["k"])
    assert sorted(up.collect(), key=str) == sorted([(1, "a", 0), (2, "B", 1), (3, "C", 0), (4, "D", 1),
                                                   (None, "z", 0)], key=str)
    m = merge.merge(target, source, ["k"], [("matched_delete", F.col("s.purged") == 1),
                                            ("matched_update", None),
                                            ("insert", F.col("s.purged") == 0)])
    assert sorted(m.collect(), key=str) == sorted([(1, "a", 0), (3, "C", 0), (None, "z", 0)], key=str)


CDC = "k BIGINT, ts TIMESTAMP, seq BIGINT, op STRING, is_deleted BOOLEAN, v DOUBLE"


def test_cdc_apply_rules(spark):
    target = spark.createDataFrame([(1, ts(1), 1, "I", False, 1.0), (2, ts(1), 2, "I", False, 2.0),
                                    (3, ts(2), 3, "I", False, 3.0), (4, ts(2), 4, "I", False, 4.0)], CDC)
    log = spark.createDataFrame([
        (1, ts(3), 10, "U", False, 10.0),    # matched U updates
        (1, ts(3), 11, "U", False, 11.0),    # same stamp, higher seq wins
        (2, ts(3), 12, "D", False, None),    # matched D deletes
        (3, ts(3), 13, "I", False, 30.0),    # matched I does nothing
        (5, ts(3), 14, None, False, 5.0),    # unmatched NULL inserts
        (6, ts(3), 15, "D", True, None),     # unmatched D does nothing
        (4, ts(1), 16, "U", False, 40.0),    # older than the mark: ignored
    ], CDC)
    out = {r.k: r.v for r in merge.cdc_apply(target, log, ["k"], "ts", "seq", "op").collect()}
    assert out == {1: 11.0, 3: 3.0, 4: 4.0, 5: 5.0}
    strict = {r.k: r.v for r in merge.cdc_apply(target, log, ["k"], "ts", "seq", "op", strict=True).collect()}
    # strict: D needs is_deleted, NULL flags do nothing
    assert strict == {1: 11.0, 2: 2.0, 3: 3.0, 4: 4.0}


def test_merge_nested_contacts(spark):
    t = spark.createDataFrame([(1, ["a", "b"]), (2, None), (3, ["x"])], "id INT, c ARRAY<STRING>")
    d = spark.createDataFrame([(1, ["b", "c", "c"]), (2, ["p"]), (3, []), (4, None)], "id INT, c ARRAY<STRING>")
    out = {r.id: r.c for r in merge.merge_nested(t, d, "id", "c").collect()}
    assert out == {1: ["a", "b", "c"], 2: ["p"], 3: ["x"], 4: None}


def test_merge_changed_and_history_laws(spark):
    base = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.75), (4, None)], "id INT, score DOUBLE")
    cur = spark.createDataFrame([(1, 0.6), (2, 0.35), (3, 0.75), (5, 0.1), (4, None)], "id INT, score DOUBLE")
    m = {r.id: r.action for r in merge.merge_changed(base, cur, ["id"], ["score"]).collect()}
    assert m == {1: "updated", 2: "updated", 3: "unchanged", 5: "inserted", 4: "unchanged"}
    merged = merge.merge_changed(base, cur, ["id"], ["score"]).drop("action")
    again = merge.merge_changed(merged, cur, ["id"], ["score"])
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_scd2_versions_never_overlap(spark):
    rows = [(1, ts(1), 1, "I", False, 1.0), (1, ts(2), 2, "U", False, 1.0), (1, ts(3), 3, "U", False, 2.0),
            (1, ts(4), 4, "D", True, None), (1, ts(5), 5, "I", False, 3.0), (2, ts(1), 6, None, None, None)]
    log = spark.createDataFrame(rows, CDC)
    v = history.scd2(log, ["k"], "ts", "seq", ["v"], "op").orderBy("k", "from_seq").collect()
    got = [(r.k, r.from_seq, r.valid_to, r.is_current, r.v) for r in v]
    assert got == [(1, 1, dt.datetime(2026, 9, 3), False, 1.0), (1, 3, dt.datetime(2026, 9, 4), False, 2.0),
                   (1, 5, None, True, 3.0), (2, 6, None, True, None)]


def test_scd3_previous_value(spark):
    rows = [(1, ts(1), 1, "I", "a"), (1, ts(2), 2, "U", "b"), (1, ts(3), 3, "U", "b"), (1, ts(4), 4, "D", "c"),
            (2, ts(1), 5, "I", "x"), (2, ts(2), 6, "U", None)]
    log = spark.createDataFrame(rows, "k INT, ts TIMESTAMP, seq INT, op STRING, s STRING")
    out = {r.k: (r.current_value, r.previous_value, r.changed_at)
           for r in history.scd3(log, ["k"], "ts", "seq", "s", "op").collect()}
    assert out == {1: ("b", "a", dt.datetime(2026, 9, 2)), 2: ("x", None, dt.datetime(2026, 9, 1))}


def test_changed_chunks_example(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id INT, data STRING")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "D")], "id INT, data STRING")
    out = {r.chunk_no: r.changed for r in history.changed_chunks(old, new, "id", 2, ["id", "data"]).collect()}
    assert out == {1: False, 2: True}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_stable_row_ids_independent_of_partitioning(spark, parts):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a INT, b INT").repartition(parts)
    got = sorted((r.row_id, r.a, r.b) for r in stable_row_ids(df, ["a", "b"]).collect())
    expected = [(i, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == expected


def test_distribution_ranks_match_window_functions(spark):
    rng = random.Random(8)
    rows = [(i, float(rng.randint(0, 30))) for i in range(203)]
    df = spark.createDataFrame(rows, "id INT, v DOUBLE")
    w = Window.orderBy("v")
    exp = df.select("id", F.percent_rank().over(w).alias("p"), F.cume_dist().over(w).alias("c"),
                    F.ntile(4).over(Window.orderBy("v", "id")).alias("q"))
    exp = {r.id: (round(r.p, 9), round(r.c, 9), r.q) for r in exp.collect()}
    got = {r.id: (round(r.pct_rank, 9), round(r.cume_dist, 9), r.quartile)
           for r in distribution_ranks(df, "v", "id").collect()}
    assert got == exp


def test_day_islands_and_streaks(spark):
    d = [("m", dt.date(2026, 9, x)) for x in (1, 2, 3, 5, 6, 7, 8, 9, 9)] + [("n", dt.date(2026, 9, 1))]
    df = spark.createDataFrame(d, "k STRING, day DATE")
    out = sorted((r.k, r.start.day, r.end.day, r.days) for r in day_islands(df, "k", "day").collect())
    assert out == [("m", 1, 3, 3), ("m", 5, 9, 5), ("n", 1, 1, 1)]
    assert day_islands(df, "k", "day", 5).count() == 1


def test_adjacent_pairs_match_lead(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.5 else f"u{rng.randint(0, 5)}", ts(rng.randint(1, 6), rng.randint(0, 23)), i,
             rng.choice(["login", "logout"])) for i in range(300)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, id INT, e STRING").withColumn("d", F.to_date("t"))
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.withColumn("ne", F.lead("e").over(w)).withColumn("nid", F.lead("id").over(w)).where("ne IS NOT NULL")
    got = adjacent_pairs(df, "k", "d", ["t", "id"], ["e", "id"])
    assert sorted((r.k, r.id, r.next_id, r.e, r.next_e) for r in got.collect()) == \
        sorted((r.k, r.id, r.nid, r.e, r.ne) for r in exp.collect())


def test_capacity_batches_example(spark):
    df = spark.createDataFrame([("etl", 610, 1), ("etl", 390, 2), ("etl", 1, 3), ("etl", 1200, 4), ("etl", 30, 5)], "project STRING, gib INT, job INT")
    out = capacity_batches(df, "project", ["job"], "gib", "job", 1000).orderBy("batch_no").collect()
    assert [r.last_item for r in out] == [2, 3, 4, 5]
    assert [r.weight for r in out] == [1000, 1, 1200, 30]


def test_asof_best_matches_inequality_join(spark):
    rng = random.Random(9)
    scores = [("hot" if rng.random() < 0.6 else "m1", ts(rng.randint(1, 9), rng.randint(0, 23)), rng.randint(1, 3), i,
               float(rng.randint(0, 99))) for i in range(120)]
    events = [("hot" if rng.random() < 0.6 else rng.choice(["m1", "m2"]), ts(rng.randint(1, 9), rng.randint(0, 23)), j)
              for j in range(80)]
    s = spark.createDataFrame(scores, "m STRING, eff TIMESTAMP, pr INT, sid INT, score DOUBLE")
    e = spark.createDataFrame(events, "m STRING, at TIMESTAMP, eid INT")
    got = {r.eid: (r.best.sid if r.best else None)
           for r in asof_best(e, s, ["m"], "at", "eff", ["pr", "eff", "sid"], ["score"]).collect()}
    expected = {}
    for m, at, eid in events:
        cands = [(pr, eff, sid) for (mm, eff, pr, sid, _) in scores if mm == m and eff <= at]
        expected[eid] = max(cands)[2] if cands else None
    assert got == expected


def test_hash_sample_is_stable_and_sample_n_exact(spark):
    df = spark.createDataFrame([(f"T{i:05d}",) for i in range(1000)], "t STRING")
    a = {r.t for r in hash_sample(df, "t", 10).collect()}
    b = {r.t for r in hash_sample(df.repartition(5), "t", 10).collect()}
    assert a == b and 50 < len(a) < 150
    assert sample_n(df, "t", 37).count() == 37
    assert sample_n(df.limit(20), "t", 37).count() == 20


def test_public_code_examples_round_trip(spark):
    ids = [0, 1, 2, 112, 256, 123456, 2 ** 40 + 7, 2 ** 62]
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    out = df.select("id", encode_public_code(F.col("id")).alias("c")) \
            .withColumn("back", decode_public_code(F.col("c"))).collect()
    codes = {r.id: r.c for r in out}
    assert codes[0] == "" and codes[1] == "AE" and codes[2] == "A9" and codes[112] == "8A"
    assert codes[256] == "AEAA" and codes[123456] == "AHREA"
    assert all(r.back == r.id for r in out)


def test_hierarchy_levels_and_cycle(spark):
    edges = spark.createDataFrame([(0, None), (1, 0), (2, 1), (3, 2), (7, 99)], "node BIGINT, parent BIGINT")
    out = {r.node: r.level for r in hierarchy_levels(edges, "node", "parent").collect()}
    assert out == {0: 1, 1: 2, 2: 3, 3: 4, 7: None}
    cyc = spark.createDataFrame([(0, None), (1, 0), (2, 3), (3, 2), (4, 1), (2, 4)], "node BIGINT, parent BIGINT")
    with pytest.raises(HierarchyError):
        hierarchy_levels(cyc, "node", "parent").collect()
    with pytest.raises(HierarchyError):
        hierarchy_levels(edges, "node", "parent", max_depth=2).collect()


def test_capacity_batches_chunked_matches_sequential(spark):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.7 else "p2", rng.choice([0, 0, 5, 90, 300, 999, 1000, 1001, 2500]), i)
            for i in range(700)]
    df = spark.createDataFrame(rows, "k STRING, w INT, t INT")
    got = sorted((r.k, r.batch_no, r.jobs, r.weight, r.last_item)
                 for r in capacity_batches(df, "k", ["t"], "w", "t", 1000, chunk_rows=37).collect())
    expected = []
    for k in ("hot", "p2"):
        batch, total, count, last = 1, 0, 0, None
        for kk, w, t in rows:
            if kk != k:
                continue
            if count > 0 and total + w > 1000:
                expected.append((k, batch, count, total, last))
                batch, total, count = batch + 1, 0, 0
            total, count, last = total + w, count + 1, t
        expected.append((k, batch, count, total, last))
    assert got == sorted(expected)


def test_nth_highest_by_value_and_position(spark):
    from ledgerlake.operators.ranking import nth_highest
    df = spark.createDataFrame([("a", 5), ("a", 9), ("a", 9), ("a", 7), ("b", 1)], "g STRING, v INT")
    assert sorted(tuple(r) for r in nth_highest(df, ["g"], "v", 2).collect()) == [("a", 7)]
    assert sorted(tuple(r) for r in nth_highest(df, ["g"], "v", 2, by_value=False).collect()) == [("a", 9)]


def test_process_durations_drop_incomplete(spark):
    from ledgerlake.operators.sequences import process_durations
    df = spark.createDataFrame([("g", "r1", ts(1, 0, 0), "RUNNING"), ("g", "r1", ts(1, 0, 2), "DONE"),
                                ("g", "r2", ts(1, 1, 0), "RUNNING"), ("g", "r2", ts(1, 1, 4), "DONE"),
                                ("g", "r3", ts(1, 2, 0), "RUNNING")], "grp STRING, run STRING, t TIMESTAMP, s STRING")
    out = process_durations(df, ["grp"], "run", "t", "s", "RUNNING", "DONE").collect()[0]
    assert out.runs == 2 and out.mean_seconds == 180.0


def test_path_and_date_helpers(spark):
    from ledgerlake.functions.columns import any_date_between, last_segment
    df = spark.createDataFrame([("gs://b/x/y/",), ("gs://b/x/y",), ("z",), (None,)], "u STRING")
    assert [r[0] for r in df.select(last_segment("u")).collect()] == ["y", "y", "z", None]
    d = spark.createDataFrame([([dt.date(2026, 9, 1), dt.date(2026, 9, 20)],), ([],), (None,)], "d ARRAY<DATE>")
    got = [r[0] for r in d.select(any_date_between("d", F.lit(dt.date(2026, 9, 15)), F.lit(dt.date(2026, 9, 30)))).collect()]
    assert got == [True, False, False]


def test_sql_functions_compose(spark):
    from ledgerlake.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    r = spark.sql("SELECT tib_cost(1099511627776, 6.25) AS c, norm_token('  ab ') AS t, "
                  "strip_decorator('tbl$2026') AS s, norm_token(strip_decorator(' x@1 ')) AS n").collect()[0]
    assert (r.c, r.t, r.s, r.n) == (6.25, "AB", "tbl", "X")


def test_conform_types_and_layout(spark):
    from ledgerlake.operators.layout import conform_types, partition_skew, rebalance
    df = spark.createDataFrame([(None, None, None), ("a", 1, 2.5)], "s STRING, i BIGINT, d DOUBLE")
    assert [tuple(r) for r in conform_types(df).collect()] == [("", 0, 0.0), ("a", 1, 2.5)]
    hot = spark.createDataFrame([("hot", i) for i in range(400)] + [("cold", i) for i in range(40)], "k STRING, v INT")
    plain = partition_skew(rebalance(hot, 8, ["k"])).collect()
    salted = partition_skew(rebalance(hot, 8, ["k"], salt=8)).collect()
    assert max(r.rows for r in salted) < max(r.rows for r in plain)
    assert sum(r.rows for r in salted) == 440


def test_delimited_quarantine_and_raw_json(spark, tmp_path):
    from pyspark.sql import types as T
    from ledgerlake.sources.files import read_delimited_quarantine, read_raw_json
    p = tmp_path / "in.csv"
    # made-up file: one line has a non-numeric count
    p.write_text("name,n\na,1\nb,oops\nc,3\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    good, bad = read_delimited_quarantine(spark, str(p), schema)
    assert sorted(tuple(r) for r in good.collect()) == [("a", 1), ("c", 3)]
    assert [r.raw for r in bad.collect()] == ["b,oops"]
    folder = tmp_path / "raw" / "day=2026-09-30" / "hour=01"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text('{"a": 1}\n{"a": \n')
    rows = read_raw_json(spark, str(tmp_path / "raw")).select("raw", "payload", "day", "hour").collect()
    assert sorted((r.payload is None, str(r.day), r.hour) for r in rows) == [(False, "2026-09-30", 1), (True, "2026-09-30", 1)]


def test_swap_adjacent_and_pivot_lists(spark):
    from ledgerlake.operators.ranking import pivot_lists, swap_adjacent
    seats = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")], "id INT, name STRING")
    out = [r.name for r in swap_adjacent(seats, [], ["id"], "name").orderBy("id").collect()]
    assert out == ["b", "a", "d", "c", "e"]
    df = spark.createDataFrame([("x", 3), ("x", 1), ("y", 2)], "cat STRING, v INT")
    rows = [tuple(r) for r in pivot_lists(df, "cat", "v", ["x", "y"]).collect()]
    assert rows == [(1, 1, 2), (2, 3, None)]


def test_join_self_compare(spark):
    from ledgerlake.operators.joins import join_self_compare
    nodes = spark.createDataFrame([(1, 100.0), (2, 150.0), (3, 90.0), (4, 500.0)], "id INT, pay DOUBLE")
    edges = spark.createDataFrame([(2, 1), (3, 1)], "id INT, boss INT")
    assert sorted(r.id for r in join_self_compare(nodes, edges, "id", "boss", "pay", threshold=400).collect()) == [2, 4]


def test_bucketed_join_needs_no_shuffle(spark):
    from ledgerlake.sinks.files import write_bucketed
    a = spark.range(2000).withColumnRenamed("id", "k").withColumn("x", F.col("k") * 2)
    b = spark.range(2000).withColumnRenamed("id", "k").withColumn("y", F.col("k") * 3)
    write_bucketed(a, "bucket_a", 8, "k")
    write_bucketed(b, "bucket_b", 8, "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        j = spark.table("bucket_a").join(spark.table("bucket_b"), "k")
        plan = j._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and j.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_save_table_appends_by_name(spark):
    from ledgerlake.sinks.files import save_table
    save_table(spark.createDataFrame([(7, "eu")], "seats INT, region STRING"), "licences", "overwrite")
    save_table(spark.createDataFrame([("us", 9)], "region STRING, seats INT"), "licences", "append")
    assert sorted(tuple(r) for r in spark.table("licences").collect()) == [(7, "eu"), (9, "us")]


def test_generate_rows_sql_and_vectorized(spark):
    import pandas as pd
    from ledgerlake.functions.vectorized import vectorized
    from ledgerlake.sources.files import generate_rows, sql_over_views
    g = generate_rows(spark, 5000, seed=3)
    assert g.count() == 5000 and sorted(g.limit(5).collect()) == sorted(generate_rows(spark, 5000, seed=3).limit(5).collect())
    out = sql_over_views(spark, {"orders_v": g}, "SELECT count(*) AS n FROM orders_v WHERE amount >= :lo", {"lo": 500.0})
    assert out.collect()[0].n == g.where("amount >= 500").count()

    def double(s: pd.Series) -> pd.Series:
        return s * 2

    twice = vectorized(double, "double")
    assert g.select(twice("amount").alias("a2"), "amount").where("a2 != amount * 2").count() == 0


def test_stream_route_by_event_date(spark, sf0001, tmp_path):
    from ledgerlake.streaming.jobs import stream_route_by_event_date
    a = spark.read.parquet(f"{sf0001}/member_activity.parquet")
    a.repartition(3).write.parquet(str(tmp_path / "landing"))
    src = spark.readStream.schema(a.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "landing"))
    out = stream_route_by_event_date(spark, src, str(tmp_path / "job"))
    back = spark.read.parquet(out)
    assert back.count() == a.count()
    assert back.select(*a.columns).exceptAll(a).count() == 0


def test_with_neighbor_matches_lag_and_lead(spark):
    from ledgerlake.operators.sequences import with_neighbor
    rng = random.Random(12)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 4)}", ts(rng.randint(1, 5), rng.randint(0, 23)), i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, id INT").withColumn("d", F.to_date("t"))
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = {r.id: (r.p, r.n) for r in df.select("id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n")).collect()}
    prev = {r.id: r.prev_id for r in with_neighbor(df, "k", "d", ["t", "id"], ["id"], "previous").collect()}
    nxt = {r.id: r.next_id for r in with_neighbor(df, "k", "d", ["t", "id"], ["id"], "next").collect()}
    assert {i: (prev[i], nxt[i]) for i in prev} == exp


def test_local_hour_ignores_session_zone(spark):
    from ledgerlake.functions.columns import local_hour, utc_date
    df = spark.createDataFrame([(dt.datetime(2026, 9, 1, 3, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2026, 12, 1, 3, 30, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    before = [tuple(r) for r in df.select(local_hour("t", "America/New_York"), utc_date("t")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = [tuple(r) for r in df.select(local_hour("t", "America/New_York"), utc_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [(23, dt.date(2026, 9, 1)), (22, dt.date(2026, 12, 1))]


def test_children_merge_by_their_key(spark):
    kind = "id INT, c ARRAY<STRUCT<k: INT, v: STRING>>"
    target = spark.createDataFrame([(1, [(1, "a"), (3, "c")]), (2, [(1, "x")]), (4, None)], kind)
    delta = spark.createDataFrame([(1, [(3, None), (2, "b")]), (3, [(5, "n")]), (4, [(1, "y")])], kind)
    got = {r.id: ([tuple(x) for x in r.c], r.updated, r.appended) for r in merge.merge_children(target, delta, "id", "c", "k").collect()}
    assert got == {1: ([(1, "a"), (2, "b"), (3, None)], 1, 1), 2: ([(1, "x")], 0, 0), 3: ([(5, "n")], 0, 1), 4: ([(1, "y")], 0, 1)}


def test_rows_without_a_recent_event_equal_not_exists(spark):
    from ledgerlake.operators.joins import without_recent
    at = lambda hour: f"timestamp_seconds({hour} * 3600)"
    left = spark.range(200).selectExpr("id % 7 AS k", f"{at('(id * 37) % 400')} AS changed").distinct()
    events = spark.range(60).selectExpr("nullif(id % 6, 5) AS k", f"{at('(id * id * 11) % 400')} AS ran")
    got = {tuple(r) for r in without_recent(left, events, ["k"], "changed", "ran", 24, "last").collect()}
    left.createOrReplaceTempView("changed_rows")
    events.createOrReplaceTempView("ran_events")
    want = spark.sql("""SELECT c.k, c.changed, max(e.ran) FROM changed_rows c LEFT JOIN ran_events e ON e.k = c.k AND e.ran <= c.changed
                        GROUP BY c.k, c.changed HAVING coalesce(max(e.ran) < c.changed - INTERVAL 24 HOURS, true)""")
    assert got == {tuple(r) for r in want.collect()} and 0 < len(got) < left.count()


def test_a_plain_table_joins_its_shard_family(spark, tmp_path):
    from ledgerlake.plans import catalog
    rows = [("p", "d", name, 5) for name in ("jobs", "jobs_20260901", "jobs_20260903", "other")]
    t = spark.createDataFrame(rows, "project_id STRING, dataset_id STRING, table_name STRING, size_bytes BIGINT")
    t.selectExpr("*", "DATE '2026-10-01' AS snapshot_date", "false AS deleted").write.parquet(f"{tmp_path}/table_catalog.parquet")
    got = {r.family: (r.is_sharded, r.first_shard, r.last_shard, r.shards, r.size_bytes) for r in catalog.collapse_shards(spark, str(tmp_path)).collect()}
    assert got == {"jobs": (True, "20260901", "20260903", 3, 15), "other": (False, None, None, 1, 5)}
