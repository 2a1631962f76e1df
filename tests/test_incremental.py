"""The daily load loses nothing, however landings arrive.  All values are made up."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from revlens.operators.dimensions import apply_logins
from revlens.plans.warehouse import PublishError, full_load_job, gated_full_load, stage_reviews_job, table_checks
from revlens.schemas import ACCOUNT_SCHEMA, TABLE_KEYS, WAREHOUSE_SCHEMAS
from revlens.sources.store import TableStore, Update
from revlens.streaming.incremental import PR_KEY, IncrementalLoader, run_incremental_load
from tests.fixtures import GOLDEN_PRS, GOLDEN_REVIEWS, pr, write_landing
from tests.test_streaming import item, pulls_page, reviews_page, write_pages

RUN = "run-20250104T0200"


SKIP = {"loaded_at", "first_seen_at", "updated_at"}
KEYS = {"user_key", "author_key", "reviewer_key"}  # numbered in order of arrival


def contents(store, *tables, skip=SKIP):
    """All rows of the given tables, in no order."""
    return {t: sorted(str(sorted(r.asDict().items())) for r in store.read(t).drop(*skip).collect()) for t in tables or ("dim_users", "fact_pull_requests", "fact_reviews", "fact_daily_repo_metrics")}


def fresh_warehouse(spark):
    folder, warehouse = write_landing(spark, GOLDEN_PRS, GOLDEN_REVIEWS), tempfile.mkdtemp(prefix="revlens-wh-")
    full_load_job(spark, folder, warehouse)
    return folder, warehouse


def loaded(spark, batches):
    folder, warehouse = fresh_warehouse(spark)
    for rows in batches:
        write_pages(spark, folder, rows)
        run_incremental_load(spark, folder, warehouse, os.path.join(warehouse, "_checkpoints"))
    return TableStore(spark, warehouse)


def early_review():
    return [reviews_page("r1", RUN, 9, [{"id": 950, "user": {"login": "zoe", "id": 50}, "body": "x", "state": "APPROVED", "submitted_at": "2025-01-02T10:00:00Z"}])]


def late_pr():
    new = item(109, 9, "open", "2025-01-02T08:00:00Z") | {"user": {"login": "yan", "id": 51}}
    return [pulls_page("p1", RUN, [new, item(110, 10, "strange", "2025-01-01T08:00:00Z")])]


def test_review_before_its_pr_new_author_and_rejected_pr(spark):
    store = loaded(spark, [early_review(), late_pr()])
    review = store.read("fact_reviews").where("review_id = 950").first()
    assert review["pr_id"] == 109 and review["is_first_review"] and float(review["response_time_hours"]) == 2.0
    users = {r["login"]: r["user_key"] for r in store.read("dim_users").collect()}
    assert store.read("fact_pull_requests").where("pr_id = 109").first()["author_key"] == users["yan"]
    assert store.read("fact_pull_requests").where("pr_id = 110").isEmpty()
    assert store.read("fact_daily_repo_metrics").where("date_key = 20250101").first()["open_prs"] == 1
    # How pages are split into files and batches does not matter.
    together = loaded(spark, [early_review() + late_pr()])
    assert contents(store, skip=SKIP | KEYS) == contents(together, skip=SKIP | KEYS)


class Crash(Exception):
    pass


def test_a_batch_picks_its_reviews_without_shuffling_all_that_landed(spark, monkeypatch):
    folder, warehouse = fresh_warehouse(spark)
    write_pages(spark, folder, early_review() + late_pr())
    run_incremental_load(spark, folder, warehouse, os.path.join(warehouse, "_checkpoints"))
    store, loader = TableStore(spark, warehouse), IncrementalLoader(spark, folder, warehouse)
    prs = store.read("fact_pull_requests")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        few = loader._review_values(prs.select(*PR_KEY), store.read("landed_reviews"), prs)
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "LeftSemi" in plan and not [x for x in plan.splitlines() if "SortMergeJoin" in x and "LeftSemi" in x]
        monkeypatch.setattr("revlens.operators.keep.BROADCAST_KEYS", 0)
        many = loader._review_values(prs.select(*PR_KEY), store.read("landed_reviews"), prs)
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_batch_that_dies_anywhere_loses_nothing(spark, monkeypatch):
    folder, warehouse = fresh_warehouse(spark)
    store = TableStore(spark, warehouse)
    checkpoint = os.path.join(warehouse, "_checkpoints")
    load = lambda: run_incremental_load(spark, folder, warehouse, checkpoint)
    write_pages(spark, folder, early_review())
    load()
    write_pages(spark, folder, late_pr())
    before, written, publish = contents(store), TableStore._written, Update.publish

    # After the PR fact is written, before the review fact is; and after all writes.
    for table in ("judged_reviews", "fact_daily_repo_metrics"):
        def dies(self, name, *args, table=table):
            if name == table:
                raise Crash(name)
            return written(self, name, *args)

        monkeypatch.setattr(TableStore, "_written", dies)
        with pytest.raises(Exception, match="Crash"):
            load()
        assert contents(store) == before
    monkeypatch.setattr(TableStore, "_written", written)

    # All is published, but the stream does not know yet and repeats the batch.
    def dies_late(self, **applied):
        publish(self, **applied)
        raise Crash("published")

    monkeypatch.setattr(Update, "publish", dies_late)
    with pytest.raises(Exception, match="Crash"):
        load()
    monkeypatch.setattr(Update, "publish", publish)
    after, number = contents(store), store.update().number
    load()
    assert store.update().number == number and contents(store) == after
    assert after == contents(loaded(spark, [early_review(), late_pr()]))
    assert store.read("fact_reviews").where("review_id = 950").count() == 1


def test_logins_of_many_runs_equal_one_run_after_another(spark):
    rng = np.random.default_rng(11)
    names = "abcdefgh"
    accounts = {n: (n, k, ("User", "Bot")[k % 2], f"name {n}" if k % 3 else None, f"http://{n}" if k % 4 else None) for k, n in enumerate(names[:6])}
    users = {k: {"key": k, "login": names[k], "name": f"old {k}", "avatar": None, "type": "User"} for k in range(1, 5)}
    stored = [(u["key"], i, u["login"], u["name"], u["avatar"], u["type"], None, None) for i, u in users.items()]
    gifts = []
    for run in range(9):
        ids, logins = rng.permutation(8)[:3], rng.permutation(len(names))[:3]
        gifts += [(f"run-{run}", int(i), names[n]) for i, n in zip(ids, logins)]
        own = {int(i): names[n] for i, n in zip(ids, logins)}
        former = {i: u["login"] for i, u in users.items()}
        for i, u in users.items():
            if u["login"] in own.values() and i not in own:
                u["login"] = None
        for i, login in own.items():
            _, _, kind, name, avatar = accounts.get(login, (None, None, "User", None, None))
            if i not in users:
                users[i] = {"key": None, "login": login, "name": name, "avatar": avatar, "type": kind}
            elif former[i] != login:
                users[i] |= {"login": login, "name": name or users[i]["name"], "avatar": avatar or users[i]["avatar"], "type": kind}
    found = apply_logins(spark.createDataFrame(stored, WAREHOUSE_SCHEMAS["dim_users"]), spark.createDataFrame(gifts, "run_id string, user_id long, login string"),
                         spark.createDataFrame([(*a, None) for a in accounts.values()], ACCOUNT_SCHEMA)).collect()
    assert {r["user_id"]: (r["login"], r["display_name"], r["avatar_url"], r["user_type"]) for r in found} == {i: (u["login"], u["name"], u["avatar"], u["type"]) for i, u in users.items()}
    keys = {r["user_id"]: r["user_key"] for r in found}
    assert all(keys[i] == u["key"] for i, u in users.items() if u["key"]) and len(set(keys.values())) == len(keys)


def test_feeds_without_rows(spark):
    folder = write_landing(spark, GOLDEN_PRS, [])
    warehouse = tempfile.mkdtemp(prefix="revlens-wh-")
    assert full_load_job(spark, folder, warehouse).tables["fact_reviews"].count() == 0
    assert TableStore(spark, warehouse).read("fact_reviews").columns[0] == "review_key"
    assert stage_reviews_job(spark, folder, warehouse).count() == 0
    assert {r["published"] for r in gated_full_load(spark, write_landing(spark, [], [])).collect()} == {True}


def test_a_failed_gate_keeps_tables_and_views(spark):
    _, warehouse = fresh_warehouse(spark)
    store = TableStore(spark, warehouse)
    before, views = contents(store), {v: spark.table(v).count() for v in ("vw_pull_requests", "vw_reviews", "vw_daily_metrics")}
    opened = "2024-12-27T09:00:00Z"
    bad = pr(7, 301, "acme/api", 30, "open", ("l" * 300, 77), opened, None, None, 1)  # a login that is too long
    unclean = pr(7, 302, "acme/api", 31, "weird", ("ann", 1), opened, None, None, 1)  # rejected by the load, a fault in strict mode only
    folders = {"violation": write_landing(spark, [*GOLDEN_PRS, bad], GOLDEN_REVIEWS), "strict": write_landing(spark, [*GOLDEN_PRS, unclean], GOLDEN_REVIEWS)}
    with pytest.raises(PublishError):
        full_load_job(spark, folders["violation"], warehouse)
    for name, folder in folders.items():
        load = full_load_job(spark, folder, warehouse, strict=name == "strict", on_fault="keep")
        assert not load.published and contents(store) == before
        assert {v: spark.table(v).count() for v in views} == views
    counts = {r["table_name"]: r["row_violations"] for r in gated_full_load(spark, folders["violation"]).collect()}
    assert counts["dim_users"] == 1 and sum(counts.values()) == 1


def test_the_gate_counts_repeated_keys(spark):
    # Two repository names with one CRC-32, and so one derived id.
    names = ["o/plumless", "o/buckeroo"]
    rows = [(k, 5, *n.split("/")[::-1], n, "main", None, False, None, None, None) for k, n in enumerate(names)]
    tables = {"dim_repositories": spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["dim_repositories"])}
    (row,) = table_checks(tables, {"dim_repositories": 2}, TABLE_KEYS).where("table_name = 'dim_repositories'").collect()
    assert (row["row_count"], row["row_violations"], row["duplicate_keys"]) == (2, 0, 1)
