"""A history bucketed by user gives the same update without moving it."""

import uuid

import pytest

from lapse.plans import marketplace as m
from lapse.plans.jobs import update_profiles
from lapse.plans.stored_history import bucket_count, create_history, merged_history, update_history
from tests.helpers import PROFILE_SCHEMA, day, plan_text, profiles, rows_of


@pytest.fixture
def names(spark, tmp_path):
    """Two new tables, each with a folder for its files."""
    made = [(f"history_{uuid.uuid4().hex}", str(tmp_path / f"files{n}")) for n in (1, 2)]
    yield made
    for table, _ in made:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_update_equals_the_plain_one(spark, names):
    (table, path), (new_table, new_path) = names
    history = profiles(
        spark,
        [("a", {0: 2, 31: 1}, "20170401"), ("a", {0: 1}, "20170402"), ("b", {3: 7}, "20170403"), ("d", {5: 1}, "20170404")],
        shares=[None, None, {3: 990}, None],
    )
    odd = [("e", None, day("20170405")), ("f", None, day("20170406")), ("g", [(1, 0, 0)], day("20170601"))]
    history = history.union(spark.createDataFrame(odd, PROFILE_SCHEMA))
    recent = profiles(
        spark,
        [("a", {0: 4, 2: 1}, "20170501"), ("c", {}, "20170502"), ("d", {}, "20170503"), ("e", {1: 3}, "20170504"), ("g", {1: 2}, "20170505")],
    )
    create_history(history, table, path, buckets=3)
    got = update_history(recent, table, new_table, new_path)
    assert rows_of(got) == rows_of(update_profiles(recent, history))
    assert bucket_count(spark, new_table) == 3
    # The next update reads what this one wrote.
    again = merged_history(recent, new_table)
    assert rows_of(again) == rows_of(update_profiles(recent, update_profiles(recent, history)))


def test_only_recent_profiles_are_shuffled(spark, names):
    (table, path), (_, other) = names
    recent = profiles(spark, [("a", {0: 4}, "20170501")])
    create_history(recent, table, path, buckets=5)
    plan = plan_text(merged_history(recent, table))
    assert plan.count("Arguments: hashpartitioning(") == 1 and ", 5), REPARTITION_BY_NUM" in plan
    assert "Bucketed: true" in plan


def test_a_history_is_not_overwritten_while_it_is_read(spark, names):
    (table, path), (new_table, _) = names
    recent = profiles(spark, [("a", {0: 4}, "20170501")])
    create_history(recent, table, path, buckets=2)
    with pytest.raises(ValueError, match="refusing"):
        update_history(recent, table, new_table, path)
    assert rows_of(spark.table(table)) == rows_of(recent)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marketplace_history(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert rows_of(m.update_bucketed_history(spark, root)) == rows_of(m.update_history_job(spark, root))
