"""Cycle time by PR size, checked against a brute-force computation in
Python over the same fact rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from revlens.operators import kpis
from revlens.plans.workspace import Workspace


def bucket(added, deleted):
    if added is None or deleted is None:
        return "unknown"
    size = added + deleted
    for name, bound in kpis.SIZE_BUCKETS:
        if size < bound:
            return name
    return kpis.LARGEST_BUCKET


def test_cycle_time_by_pr_size_matches_brute_force(spark, odd_dir):
    prs = Workspace(spark, odd_dir).pr_values.cache()
    got = {(r["repo_full_name"], r["size_bucket"]): r for r in kpis.cycle_time_by_pr_size(prs).collect()}
    groups = defaultdict(list)
    for r in prs.collect():
        if r["merged_at"] is not None and r["state"] == "merged":
            groups[(r["repo_full_name"], bucket(r["lines_added"], r["lines_deleted"]))].append(r["cycle_time_hours"])
    assert set(got) == set(groups)
    for key, hours in groups.items():
        row = got[key]
        assert row["merged_prs"] == len(hours)
        known = [h for h in hours if h is not None]
        if known:
            mean = (sum(known) / len(known)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert row["avg_cycle_hours"] == float(mean)
            assert Decimal(str(row["median_cycle_hours"])) in set(known)
        else:
            assert row["avg_cycle_hours"] is None
