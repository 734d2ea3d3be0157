"""Writing outputs: replacement, refusal to overwrite inputs, chained runs,
restarts and the rolling update."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapse.plans import marketplace as m
from lapse.plans.jobs import (
    committed,
    consecutive_windows,
    run_daily,
    run_rolling_update,
    score_profiles,
)
from lapse.sources.storage import check_output_path, read_table, replace_table, write_and_reload
from tests.helpers import activity, profiles, rows_of


def test_replace_table_replaces(spark, sf01):
    got = m.replaced_history(spark, sf01)
    want = read_table(spark, sf01, "gap_history")
    assert got.count() == want.count()
    assert rows_of(got) == rows_of(want)


def test_refuses_to_overwrite_inputs(spark, sf01, tmp_path):
    table = str(tmp_path / "table")
    src = write_and_reload(spark, read_table(spark, sf01, "gap_history"), table)
    for bad in [table, str(tmp_path), table + "/inner", "file://" + table]:
        with pytest.raises(ValueError):
            replace_table(src, bad)
    # Nothing was deleted by the refused writes.
    assert src.count() == read_table(spark, sf01, "gap_history").count()
    check_output_path(src, str(tmp_path / "other"))
    with pytest.raises(ValueError):
        check_output_path(None, str(tmp_path / "x" / "y"), inputs=[str(tmp_path / "x")])


def test_daily_run_equals_its_parts(spark, sf01, tmp_path):
    scores = m.daily_run(spark, sf01)
    merged = m.update_history_job(spark, sf01)
    assert rows_of(scores) == rows_of(score_profiles(merged, m.AS_OF))
    assert scores.select("user_id").distinct().count() == scores.count()


def test_daily_run_restart_replaces_partial_output(spark, sf01, tmp_path):
    profiles_out, scores_out = str(tmp_path / "p"), str(tmp_path / "s")
    args = (m.activity(spark, sf01), m.users(spark, sf01), m.history(spark, sf01), m.AS_OF)
    # A stopped attempt: a stale score folder of another day and no profiles.
    stale = m.score_history_job(spark, sf01).withColumn("idle_days", F.lit(-7))
    replace_table(stale, scores_out)
    first = rows_of(run_daily(spark, *args, profiles_out, scores_out))
    second = rows_of(run_daily(spark, *args, profiles_out, scores_out))
    clean = rows_of(run_daily(spark, *args, str(tmp_path / "p2"), str(tmp_path / "s2")))
    assert first == second == clean
    assert rows_of(spark.read.parquet(scores_out)) == clean
    assert spark.read.parquet(profiles_out).count() == spark.read.parquet(str(tmp_path / "p2")).count()


def test_daily_run_refuses_history_path(spark, sf01, tmp_path):
    history_path = str(tmp_path / "history")
    history = write_and_reload(spark, m.history(spark, sf01), history_path)
    with pytest.raises(ValueError):
        run_daily(
            spark, m.activity(spark, sf01), m.users(spark, sf01), history, m.AS_OF,
            history_path, str(tmp_path / "s"),
        )
    assert spark.read.parquet(history_path).count() == m.history(spark, sf01).count()


def test_rolling_update_resumes(spark, sf01, tmp_path):
    windows = consecutive_windows(dt.date(2016, 12, 1), 6)
    assert windows[-1][1] == dt.date(2017, 5, 30)
    args = (m.activity(spark, sf01), m.users(spark, sf01), m.history(spark, sf01))
    out = str(tmp_path / "rolling")
    # Stop after two windows, then run all six into the same folder.
    run_rolling_update(spark, *args, windows[:2], out)
    resumed = run_rolling_update(spark, *args, windows, out)
    clean = run_rolling_update(spark, *args, windows, str(tmp_path / "clean"))
    assert rows_of(resumed) == rows_of(clean)
    for k, (lo, hi) in enumerate(windows, start=1):
        assert committed(spark, f"{out}/window-{k:03d}-{lo:%Y%m%d}-{hi:%Y%m%d}")
    assert not committed(spark, f"{out}/window-007")


def test_rolling_update_notices_changed_inputs(spark, tmp_path):
    windows = consecutive_windows(dt.date(2017, 1, 1), 2)
    history = profiles(spark, [("u1", {3: 2}, "20161220")])
    days = ["20170105", "20170107", "20170210"]
    args = (None, history, windows, str(tmp_path / "rolling"))
    run_rolling_update(spark, activity(spark, {"u1": days[:2]}), *args)
    corrected = run_rolling_update(spark, activity(spark, {"u1": days, "u2": days[1:]}), *args)
    clean = run_rolling_update(
        spark, activity(spark, {"u1": days, "u2": days[1:]}), *args[:-1], str(tmp_path / "clean")
    )
    assert rows_of(corrected) == rows_of(clean)
    assert {r["user_id"] for r in corrected.collect()} == {"u1", "u2"}


def test_refuses_folders_of_foreign_files(spark, tmp_path):
    # A folder of files written by another system, not named like Spark parts.
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "users.txt").write_text("u1#x#x#x#2\n")
    lines = spark.read.text(str(folder))
    for bad in [str(folder), str(folder / "sub"), str(tmp_path)]:
        with pytest.raises(ValueError):
            check_output_path(lines, bad)
    check_output_path(lines, str(tmp_path / "elsewhere"))
