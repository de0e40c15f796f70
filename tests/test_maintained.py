"""Jobs that keep tables between runs: results by hand, and runs that are repeated or start again."""

import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from ledgerlake.plans import maintained
from ledgerlake.sinks.versioned import DatedTable
from tests.compare import duck


@pytest.fixture(params=["small", "odd"])
def tables(request, sf0001, odd):
    return {"small": sf0001, "odd": odd}[request.param]


def midnight(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def utc(value):
    return value.astimezone(timezone.utc) if value is not None else None


def test_accounts_continue_from_their_own_mark(spark, tables):
    names, rows = duck(tables, "SELECT account_id, recordstamp, change_seq, operation_flag, balance, status, account_name, region_code, load_ts FROM account_changes")
    files = defaultdict(set)
    for row in rows:
        files[utc(row[-1]).date()].add(row[:-1])
    state, skipped = {}, {}
    for day, changes in sorted(files.items()):
        mark = max((row[1] for row, _ in state.values()), default=None)
        fresh = [c for c in changes if mark is None or c[1] >= mark]
        latest = {}
        for c in sorted(fresh, key=lambda c: (c[1], c[2])):
            latest[c[0]] = c
        for key, c in latest.items():
            if key not in state and c[3] != "D" or key in state and c[3] == "U":
                state[key] = (c, day)
            elif key in state and c[3] == "D":
                del state[key]
        skipped[day] = sum(utc(r[-1]).date() == day and mark is not None and r[1] < mark for r in rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = maintained.maintain_accounts_daily(spark, tables, root).collect()
    plain = lambda row: tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
    assert sorted(map(plain, got), key=str) == sorted((plain((*map(lambda v: utc(v) if isinstance(v, datetime) else v, c), day)) for c, day in state.values()), key=str)
    assert {r.load_date: r.skipped for r in DatedTable(spark, f"{root}/files").all_days().collect()} == skipped
    versions = DatedTable(spark, f"{root}/accounts").versions()
    again = maintained.maintain_accounts_daily(spark, tables, root).collect()
    assert sorted(again, key=str) == sorted(got, key=str) and DatedTable(spark, f"{root}/accounts").versions() == versions


def test_billing_runs_continue_from_the_stored_mark(spark, tables):
    lines = duck(tables, "SELECT line_id, project_id, service, usage_start_time, cost, export_time FROM billing_lines")[1]
    mark, taken = None, defaultdict(list)
    for run in ("2026-09-10", "2026-09-20", "2026-09-25", "2026-10-01"):
        own = [r for r in lines if r[5] < midnight(run) and (mark is None or r[5] > mark - timedelta(days=2))]
        for r in own:
            taken[r[0]].append(date.fromisoformat(run))
        mark = max((r[5] for r in own), default=mark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.line_id: r for r in maintained.billing_extract_by_mark(spark, tables, root).collect()}
    assert {k: (r.first_run, r.times_taken, r.project_id, r.cost) for k, r in got.items()} == {r[0]: (taken[r[0]][0], len(taken[r[0]]), r[1], r[4]) for r in lines if r[0] in taken}
    assert set(got) == {r[0] for r in lines if r[5] < midnight("2026-10-01")}
    assert max(len(x) for x in taken.values()) > 1
    assert {r.line_id: r for r in maintained.billing_extract_by_mark(spark, tables, root).collect()} == got


def test_a_run_that_stopped_halfway_starts_again(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = {tuple(r) for r in maintained.billing_extract_by_mark(spark, sf0001).collect()}
    maintained.billing_extract_by_mark(spark, sf0001, root, runs=("2026-09-10",))
    # The second run fails after the extract and leaves a version that is not complete.
    lines = spark.read.parquet(f"{sf0001}/billing_lines.parquet")
    table = DatedTable(spark, f"{root}/extract")
    lines.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table.path(2026092000))
    assert {tuple(r) for r in maintained.billing_extract_by_mark(spark, sf0001, root).collect()} == whole


def test_repeated_nights_change_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = lambda first, last: {tuple(r) for r in maintained.nightly_scoring_run(spark, sf0001, root, first, last).collect()}
    run("2026-09-20", "2026-09-23")
    once = run("2026-09-24", "2026-09-25")
    assert run("2026-09-20", "2026-09-25") == once and len({r[0] for r in once}) == len(once)
    assert any(r[-1] is None for r in once) and len({r[-1] for r in once}) > 2
