"""Warehouse loads: keys, reloads, upserts and the full load's invariants."""

from __future__ import annotations

import tempfile

import pytest

from revlens.operators import quality
from revlens.operators.clean import clean_pull_requests
from revlens.operators.dimensions import build_dim_users
from revlens.operators.facts import load_fact_pull_requests
from revlens.operators.feeds import raw_pr_feed, raw_review_feed
from revlens.operators.upsert import assign_keys, upsert
from revlens.plans.warehouse import full_load_job
from revlens.plans.workspace import Workspace
from tests.fixtures import GOLDEN_PRS, GOLDEN_REVIEWS, pr, write_landing


def test_assign_keys_dense_and_after_existing(spark):
    rows = spark.createDataFrame([(f"n{i}",) for i in range(500)], "name string")
    existing = spark.createDataFrame([(7,), (40,)], "k long")
    keyed = assign_keys(rows, ["name"], "k", existing, buckets=16)
    keys = sorted(r["k"] for r in keyed.collect())
    assert keys == list(range(41, 541))
    again = {r["name"]: r["k"] for r in assign_keys(rows.repartition(7), ["name"], "k", existing, buckets=16).collect()}
    assert again == {r["name"]: r["k"] for r in keyed.collect()}


def test_upsert_rules(spark):
    target = spark.createDataFrame(
        [(1, "a", "old", "keep", "x"), (2, "b", "old", "keep", "y")], "k long, nat string, v string, io string, kn string"
    )
    source = spark.createDataFrame(
        [("a", None, "new", None), ("c", "new", "new", "z")], "nat string, v string, io string, kn string"
    )
    out = {r["nat"]: tuple(r) for r in upsert(target, source, ["nat"], "k", insert_only=["io"], keep_if_null=["kn"]).collect()}
    assert out == {
        "a": (1, "a", None, "keep", "x"),
        "b": (2, "b", "old", "keep", "y"),
        "c": (3, "c", "new", "new", "z"),
    }


def test_reload_keeps_keys_and_insert_only_columns(spark):
    first = write_landing(spark, GOLDEN_PRS, GOLDEN_REVIEWS)
    ws = Workspace(spark, first)
    loaded = ws.pr_load.table.cache()
    # A second batch: PR 104 lands with a new title and no merge, PR 105 is new.
    second_prs = [
        pr(10, 104, "acme/api", 4, "closed", ("ann", 1), "2024-01-02T00:00:00Z", None, "2024-01-03T00:00:00Z", 1,
           title="renamed"),
        pr(11, 105, "acme/api", 5, "open", ("bo", 2), "2024-02-01T00:00:00Z", None, None, 1),
    ]
    second = write_landing(spark, second_prs, [])
    ws2 = Workspace(spark, second)
    clean2 = clean_pull_requests(raw_pr_feed(ws2.tables.pr_records, ws2.tables.pr_details),
                                 raw_review_feed(ws2.tables.review_records))
    reloaded = load_fact_pull_requests(clean2, ws.dim_repositories, ws.dim_users, existing=loaded).table
    before = {r["pr_id"]: r for r in loaded.collect()}
    after = {r["pr_id"]: r for r in reloaded.collect()}
    assert set(after) == set(before) | {105}
    assert after[104]["pr_key"] == before[104]["pr_key"]
    assert after[104]["title"] == before[104]["title"]
    assert after[104]["state"] == "closed" and after[104]["merged_at"] is None
    assert after[104]["cycle_time_hours"] is None
    assert after[105]["pr_key"] == 105
    assert len({r["pr_key"] for r in after.values()}) == len(after)


def test_two_logins_one_id_keeps_the_later(spark):
    prs = [pr(1, 1, "o/r", 1, "open", ("old-name", 7), "2024-01-01T00:00:00Z", None, None, 1),
           pr(2, 2, "o/r", 2, "open", ("new-name", 7), "2024-01-02T00:00:00Z", None, None, 1),
           pr(3, 3, "o/r", 3, "open", ("ghost", None), "2024-01-02T00:00:00Z", None, None, 1),
           pr(4, 4, "o/r", 4, "open", ("ghost", 9), "2024-01-02T00:00:00Z", None, None, 1)]
    folder = write_landing(spark, prs, [])
    ws = Workspace(spark, folder)
    users = build_dim_users(ws.tables.pr_records, ws.tables.review_records, ws.tables.accounts)
    got = {r["user_id"]: r["login"] for r in users.collect()}
    assert got == {7: "new-name"}


def test_full_load_twice_is_stable(spark, small_dir):
    root = tempfile.mkdtemp(prefix="revlens-wh-")
    first = full_load_job(spark, small_dir, root, loaded_at="2026-01-02 00:00:00")
    a = {r["pr_id"]: (r["title"], r["state"], r["cycle_time_hours"]) for r in first.tables["fact_pull_requests"].collect()}
    summary1 = sorted(tuple(r) for r in first.summary.collect())
    second = full_load_job(spark, small_dir, root, loaded_at="2026-01-02 00:00:00")
    b = {r["pr_id"]: (r["title"], r["state"], r["cycle_time_hours"]) for r in second.tables["fact_pull_requests"].collect()}
    assert a == b
    assert sorted(tuple(r) for r in second.summary.collect()) == summary1
    tables = second.tables
    from revlens.schemas import TABLE_KEYS
    dups = quality.check_unique_keys(tables, {k: TABLE_KEYS[k] for k in tables})
    assert dups.count() == 0


def test_audit_law(spark, small_dir):
    from revlens.plans.warehouse import load_audit
    spark.conf.set("spark.revlens.warehouse.dir", tempfile.mkdtemp(prefix="revlens-wh-"))
    try:
        m = {r["metric"]: r["value"] for r in load_audit(spark, small_dir).collect()}
    finally:
        spark.conf.unset("spark.revlens.warehouse.dir")
    assert m["raw_review_rows"] == (m["reviews_loaded"] + m["reviews_skipped"] + m["reviews_rejected"]
                                    + m["review_duplicates_dropped"])


def test_strict_validation_raises(spark, odd_dir):
    from revlens.plans import reports
    with pytest.raises(quality.ValidationError):
        reports.validate_raw_prs(spark, odd_dir, strict=True)


def test_foreign_keys_flag_pre_calendar_prs(spark):
    prs = [pr(1, 1, "o/r", 1, "open", ("a", 1), "2019-06-01T00:00:00Z", None, None, 1),
           pr(2, 2, "o/r", 2, "open", ("a", 1), "2024-06-01T00:00:00Z", None, None, 1)]
    folder = write_landing(spark, prs, [])
    from revlens.plans import reports
    rows = [tuple(r) for r in reports.check_foreign_keys(spark, folder).collect()]
    assert ("fact_pull_requests", "date_key", "1", "20190601") in rows
    assert ("fact_daily_repo_metrics", "date_key", "o/r|20190601", "20190601") in rows
    assert not [r for r in rows if r[2] == "2"]


def test_parts_are_replaced_dropped_and_appended(spark):
    from revlens.sources.store import ConflictError, TableStore, month_part

    store = TableStore(spark, tempfile.mkdtemp(prefix="revlens-store-"))
    frame = lambda *rows: spark.createDataFrame(list(rows), "id long, date_key int, v string")
    table = lambda **kw: sorted(tuple(r) for r in store.read("t", **kw).collect())
    a, b, c = (1, 20240105, "a"), (2, 20240210, "b"), (3, 20240215, "c")
    store.publish(store.write_parts("t", frame(a, b, c), month_part()))
    # The only row of January moves to March; its old month must not stay.
    moved = store.write_parts("t", frame((1, 20240301, "a")), month_part(), replaces=["202401", "202403"])
    assert table() == [a, b, c] and store.read("t").columns == ["id", "date_key", "v"]
    store.publish(moved)
    assert table() == [(1, 20240301, "a"), b, c] and table(parts=["202402"]) == [b, c]
    store.publish(store.write_parts("t", frame(a, (4, 20240220, "d")), month_part(), append=True))
    assert table(parts=["202401", "202402"]) == [a, b, c, (4, 20240220, "d")] and store.count("t") == 5
    late = store.update()
    late.add(store.write("t", frame(a)))
    store.publish(store.write("t", frame(b)))
    with pytest.raises(ConflictError):
        late.publish()
    assert table() == [b] and store.count("t") == 1


def test_tables_are_published_together(spark):
    from revlens.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="revlens-store-"))
    update = store.update()
    for name in ("one", "two"):
        seen = update.add(store.write(name, spark.range(3)))
        assert seen.count() == 3 and store.read(name) is None
    update.publish(pages=4)
    assert store.read("one").count() == store.read("two").count() == 3 and store.update().applied("pages") == 4


def test_staging_rewrites_only_runs_that_landed_again(spark):
    import json

    from revlens.plans.warehouse import stage_prs_job
    from revlens.sources.store import TableStore

    warehouse = tempfile.mkdtemp(prefix="revlens-wh-")
    row = lambda seq, pid, run, title: pr(seq, pid, "o/r", pid, "open", ("a", 1), "2024-01-02T00:00:00Z", None, None, 1, run=run, title=title)
    first = [row(1, 1, "run-1", "one"), row(2, 2, "run-2", "two"), row(3, 3, "run-3", "three")]
    stage_prs_job(spark, write_landing(spark, first, []), warehouse)
    parts = lambda: TableStore(spark, warehouse).update().state["tables"]["raw_pull_requests"]["parts"]
    before = parts()
    staged = stage_prs_job(spark, write_landing(spark, [*first, row(4, 2, "run-4", "two, again")], []), warehouse)
    after = parts()
    assert after["part=run-1"] == before["part=run-1"] and after["part=run-3"] == before["part=run-3"]
    assert "part=run-2" not in after and "part=run-4" in after
    landed = {r["pr_id"]: (r["title"], r["pipeline_run_id"], json.loads(r["raw_payload"])) for r in staged.collect()}
    assert {k: v[:2] for k, v in landed.items()} == {1: ("one", "run-1"), 2: ("two, again", "run-4"), 3: ("three", "run-3")}
    payload = landed[2][2]
    assert (payload["seq"], payload["id"], payload["user"], payload["draft"], payload["state"]) == (4, 2, {"login": "a", "id": 1}, None, "open")
