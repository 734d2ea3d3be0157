"""Physical plans: scans read only the needed columns, scoring never
shuffles, the build shuffles raw events only on (user, day) and no query
runs Python per row."""

import re

import pytest

from lapse.operators.histogram import merge_profiles, stack_profiles
from lapse.plans import marketplace as m
from lapse.plans.jobs import score_profiles
from lapse.sources.feed import activity_line_rejects, parse_activity_lines
from lapse.sources.storage import read_table
from tests.helpers import plan_text

NO_WRITE_QUERIES = [
    m.shipper_gap_buckets,
    m.shipper_gap_shares,
    m.shipper_profiles,
    m.full_profiles,
    m.legacy_profiles,
    m.merged_histogram,
    m.legacy_update,
    m.all_history_scores,
    m.history_score_series,
    m.history_tier_counts,
    m.feed_activity,
    m.imported_profiles,
    m.share_mismatch_report,
    m.late_rows,
    m.orders_churn,
    m.purchases_churn,
    m.suppliers_churn,
    m.full_history_churn,
    m.history_repeats,
    m.history_tier_series,
    m.update_drift,
]


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\(([^)]*)\)", plan)


@pytest.mark.parametrize("fn", NO_WRITE_QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, sf01, fn):
    plan = plan_text(fn(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scoring_does_not_shuffle(spark, sf01):
    plan = plan_text(score_profiles(m.history(spark, sf01), m.AS_OF))
    assert "Exchange" not in plan
    plan = plan_text(m.history_score_series(spark, sf01))
    assert "Exchange" not in plan


def test_build_shuffles_events_on_user_and_day_first(spark, sf01):
    plan = plan_text(m.full_profiles(spark, sf01))
    keys = [re.sub(r"#\d+", "", k).split(", ")[:-1] for k in _exchanges(plan)]
    # Raw events are only shuffled after map-side de-duplication, keyed by
    # user and day; every later step is keyed by user alone.
    assert ["user_id", "day"] in keys
    assert all(k in (["user_id", "day"], ["user_id"]) for k in keys)
    assert "ReadSchema: struct<shipper_id:string,day:string>" in plan
    assert "PushedFilters: [IsNotNull(shipper_id)]" in plan


def test_merge_combines_records_before_its_only_shuffle(spark, sf01):
    history = m.history(spark, sf01)
    plan = plan_text(merge_profiles(stack_profiles(history, history)))
    assert [re.sub(r"#\d+", "", k).split(", ")[:-1] for k in _exchanges(plan)] == [["user_id"]]
    assert "partial_sum" in plan


def test_feed_lines_are_split_once(spark, sf01):
    lines = read_table(spark, sf01, "cargo_post_lines")
    for parse in (parse_activity_lines, activity_line_rejects):
        tree = parse(lines)._jdf.queryExecution().executedPlan().toString()
        assert tree.count("split(") == 1


def test_users_scan_is_pruned_and_filtered(spark, sf01):
    plan = plan_text(m.cargo_owners(spark, sf01))
    assert "ReadSchema: struct<user_id:string,user_type:string>" in plan
    assert "EqualTo(user_type,2)" in plan


def test_history_scan_reads_only_profile_columns(spark, sf01):
    plan = plan_text(m.all_history_scores(spark, sf01))
    assert "updated_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_window_bounds_reach_the_scan(spark, sf01):
    plan = plan_text(m.recent_profiles(spark, sf01))
    assert "GreaterThan(day,20170501)" in plan and "LessThanOrEqual(day,20170531)" in plan
    plan = plan_text(m.suppliers_churn(spark, sf01))
    assert "LessThan(l_shipdate,2001-10-01T00:00)" in plan
