"""Jobs without reference SQL, checked by laws, round trips, brute force
or held-out accuracy."""

import json
import math
import re

from pyspark.sql import functions as F

from ledgerlake.plans import accounts, billing, members, workload


def clean_py(h):
    if h is None:
        return None
    h = re.sub(r"(?is)<script\b.*?</script\s*>", "", h)
    h = re.sub(r"(?is)<style\b.*?</style\s*>", "", h)
    h = re.sub(r"<[^>]*>", "", h)
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]:
        h = h.replace(a, b)
    h = "".join(c if (c.isalnum() or c.isspace()) else " " for c in h)
    return " ".join(h.lower().split())


def test_parse_event_props_matches_python(spark, odd):
    got = sorted(((r.event_id, r.ua, r.v, r.props_valid) for r in members.parse_event_props(spark, odd).collect()),
                 key=str)
    rows = spark.read.parquet(f"{odd}/member_activity.parquet").select("event_id", "props").collect()
    expected = []
    for r in rows:
        if r.props is None:
            exp = (None, None, None)
        else:
            try:
                o = json.loads(r.props)
                ok = isinstance(o, dict)
            except ValueError:
                o, ok = None, False
            ua = o.get("ua") if ok and isinstance(o.get("ua"), str) else None
            v = o.get("v") if ok and isinstance(o.get("v"), int) and not isinstance(o.get("v"), bool) else None
            exp = (ua, v, ok)
        expected.append((r.event_id, *exp))
    assert got == sorted(expected, key=str)


def test_sampled_click_estimate_within_bound(spark, sf001):
    est = {r.event_date: r.estimated_clicks for r in members.sampled_click_estimate(spark, sf001).collect()}
    a = spark.read.parquet(f"{sf001}/member_activity.parquet")
    true = {r.event_date: r.n for r in a.where(F.lower(F.trim("event_type")) == "click")
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    for d, n in true.items():
        if d in est:
            assert abs(est[d] - n) <= 4 * math.sqrt(9 * n) + 10
        else:
            assert n < 50
    assert set(est) <= set(true)


def test_sample_jobs_exact_and_repeatable(spark, sf001):
    a = workload.sample_jobs(spark, sf001)
    b = workload.sample_jobs(spark, sf001)
    assert a.count() == 200 and a.select("job_id").distinct().count() == 200
    assert sorted(a.collect()) == sorted(b.collect())


def test_mask_and_encrypt_laws(spark, sf001):
    m = members.mask_member_tokens(spark, sf001, salt="made-up-test-salt")
    a = spark.read.parquet(f"{sf001}/member_activity.parquet")
    assert m.select("masked_token").distinct().count() == a.select(F.upper(F.trim("member_token"))).distinct().count()
    key = bytes(range(32))  # made-up key for the test
    e = members.encrypt_member_columns(spark, sf001, key=key)
    assert e.where(~F.col("round_trip")).count() == 0
    wrong = e.select(F.try_aes_decrypt("cipher_token", F.lit(bytearray(key)), F.lit("GCM"), F.lit("DEFAULT"),
                                       F.lit("other")).alias("d"))
    assert wrong.where(F.col("d").isNotNull()).count() == 0


def test_export_billing_csv_round_trip(spark, odd):
    back = billing.export_billing_csv(spark, odd, rows_per_file=50)
    src = spark.read.parquet(f"{odd}/billing_lines.parquet")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_refresh_equals_full_recompute(spark, sf001):
    inc = billing.refresh_daily_spend(spark, sf001)
    full = billing.daily_summary(spark.read.parquet(f"{sf001}/billing_lines.parquet"))
    def norm(rows):
        return sorted(((r.project_id or ""), r.usage_date, round(r.cost, 6), r.line_count) for r in rows)

    assert norm(inc.collect()) == norm(full.collect())


def test_public_codes_round_trip(spark, sf001):
    out = members.public_id_codes(spark, sf001)
    assert out.where((F.col("status") == "ok") & ~F.col("round_trip")).count() == 0
    assert out.where((F.col("customer_id") < 0) & (F.col("status") != "rejected")).count() == 0


def test_account_laws(spark, sf001):
    ok = accounts.reconcile_live_accounts(spark, sf001).collect()[0]
    assert not ok.failed
    ids = accounts.stable_change_ids(spark, sf001)
    n = ids.count()
    assert ids.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).collect()[0] == (0, n - 1, n)
    d = accounts.dedupe_account_changes(spark, sf001)
    assert d.count() == d.select("account_id", "recordstamp").distinct().count()
    h = accounts.account_history_scd2(spark, sf001)
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.account_id") == F.col("b.account_id")) & (F.col("a.from_seq") < F.col("b.from_seq"))
                      & (F.coalesce(F.col("a.valid_to"), F.lit("2100-01-01").cast("timestamp")) > F.col("b.valid_from")))
    assert overlaps.count() == 0


def test_capacity_batches_matches_sequential_fold(spark, sf001):
    got = sorted(tuple(r) for r in workload.capacity_batches(spark, sf001).collect())
    j = spark.read.parquet(f"{sf001}/job_runs.parquet").dropDuplicates(["job_id"]) \
        .select("project_id", "creation_time", "job_id", "total_bytes_billed").toPandas()
    j = j.sort_values(["project_id", "creation_time", "job_id"])
    expected = []
    for project, g in j.groupby("project_id", sort=False):
        batch, total, count, last = 1, 0, 0, None
        for b, job in zip(g["total_bytes_billed"], g["job_id"]):
            w = 0 if b != b or b is None else math.ceil(b / 2 ** 30)
            if count > 0 and total + w > 1000:
                expected.append((project, batch, count, total, last))
                batch, total, count = batch + 1, 0, 0
            total, count, last = total + w, count + 1, job
        expected.append((project, batch, count, total, last))
    assert got == sorted(expected)


def test_public_codes_match_base32(spark, sf001):
    import base64
    for r in members.public_id_codes(spark, sf001).collect():
        if r.customer_id < 0:
            assert r.public_code is None and r.status == "rejected"
            continue
        raw = r.customer_id.to_bytes((r.customer_id.bit_length() + 7) // 8, "big")
        code = base64.b32encode(raw).decode().rstrip("=").replace("O", "8").replace("I", "9")
        assert r.public_code == code and r.round_trip


def test_pending_loads_flags_late_feeds(spark, tmp_path):
    import datetime as dt
    utc = dt.timezone.utc
    # made-up feed rows: 'games' delivered its 09-30 events only after the nightly load
    rows = [(1, "A", "click", None, "main", None, dt.datetime(2026, 9, 30, 10, tzinfo=utc), dt.date(2026, 9, 30),
             dt.datetime(2026, 9, 30, 11, tzinfo=utc), None, None),
            (2, "B", "open", None, "games", None, dt.datetime(2026, 9, 30, 12, tzinfo=utc), dt.date(2026, 9, 30),
             dt.datetime(2026, 10, 1, 3, tzinfo=utc), None, None),
            (3, "B", "open", None, "games", None, dt.datetime(2026, 9, 29, 12, tzinfo=utc), dt.date(2026, 9, 29),
             dt.datetime(2026, 9, 29, 13, tzinfo=utc), None, None)]
    schema = ("event_id BIGINT, member_token STRING, event_type STRING, event_status STRING, sub_code STRING, "
              "campaign_token STRING, event_ts TIMESTAMP, event_date DATE, ingest_ts TIMESTAMP, amount DOUBLE, props STRING")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "member_activity.parquet"))
    out = [tuple(r) for r in members.pending_loads(spark, str(tmp_path)).collect()]
    assert out == [("games", dt.date(2026, 9, 30), 1, 0)]


def test_reconcile_raises_on_mismatch(spark, sf001):
    import pytest
    from ledgerlake.operators.quality import CheckFailed
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    short = feed.select("account_id").distinct().limit(3)
    with pytest.raises(CheckFailed):
        accounts.reconcile_live_accounts(spark, sf001, applied=short)
    assert accounts.reconcile_live_accounts(spark, sf001, applied=short, raise_on_fail=False).collect()[0].failed


def _sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def _documents(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)
