"""Delimited feeds, profile and score text, quarantines and round trips.

All lines below are made up for the tests.
"""

import datetime as dt

import pytest

from lapse.plans import marketplace as m
from lapse.plans.reports import share_mismatches
from lapse.plans.text_jobs import build_profile_text, score_profile_text, update_profile_text
from lapse.sources import feed
from lapse.sources.profile_text import (
    parse_profile_lines,
    profile_line_rejects,
    profile_lines,
    score_lines,
)
from lapse.sources.storage import read_table
from tests.helpers import PROFILE_SCHEMA, day, plan_text

POST = "p#t#app#{user}#a#b#c#1#2#3#4#posted#r#{day}"


def _lines(spark, lines, extra=None):
    if extra is None:
        return spark.createDataFrame([(x,) for x in lines], "line string")
    return spark.createDataFrame([(x, extra) for x in lines], "line string, dt int")


def test_activity_line_reasons(spark):
    lines = [
        "",
        "   ",
        "a#b#c",
        POST.format(user="", day="20170503"),
        POST.format(user="u1", day="20170231"),
        POST.format(user="u1", day="20170503") + "\r",
        POST.format(user="u1", day="20170503"),
        POST.format(user=" u1", day="20170504") + "#v2",
        POST.format(user="u1", day="20170503"),
    ]
    df = _lines(spark, lines, 20170505)
    rejects = feed.activity_line_rejects(df).select("line", "reason").collect()
    assert [r["reason"] for r in rejects] == ["blank", "blank", "short", "no_user", "bad_day", "bad_day"]
    used = feed.parse_activity_lines(df).collect()
    assert sorted((r["user_id"], r["day"]) for r in used) == [
        (" u1", day("20170504")),
        ("u1", day("20170503")),
        ("u1", day("20170503")),
    ]
    assert len(rejects) + len(used) == len(lines)


def test_user_lines(spark):
    fields = ["x"] * 50
    a = "#".join(["u1", "x", "x", "x", "2"] + fields[5:])
    b = "#".join(["u2", "x", "x", "x", "NULL"] + fields[5:])
    c = "#".join(["u3", "x", "x", "x", ""] + fields[5:])
    got = feed.parse_user_lines(_lines(spark, [a, b, c, "", "u4#x"])).collect()
    assert [(r["user_id"], r["user_type"]) for r in got] == [("u1", "2"), ("u2", "NULL"), ("u3", "")]


def test_profile_text_parse_and_format(spark):
    lines = [
        "u2#(0,1,0.250)\t([11,15],3,0.750)#20170207",
        "u3#([31,),1,1.000)#20161201",
        "u4##20170210",
        "u5#(10,2,0.5)\t(2,2,0.50)#20170101",
        "",
        "u6#(12,1,1.000)#20170101",
        "u7#(0,1,0.5)#2017-01-01",
        "u8#(0,1)#20170101",
        "#(0,1,1.000)#20170101",
    ]
    df = _lines(spark, lines)
    records = parse_profile_lines(df).collect()
    got = {r["user_id"]: ([tuple(e) for e in r["buckets"]], r["last_day"]) for r in records}
    assert got == {
        "u2": ([(0, 1, 250), (11, 3, 750)], day("20170207")),
        "u3": ([(31, 1, 1000)], day("20161201")),
        "u4": ([], day("20170210")),
        "u5": ([(2, 2, 500), (10, 2, 500)], day("20170101")),
    }
    reasons = [r["reason"] for r in profile_line_rejects(df).collect()]
    assert reasons == ["blank", "bad_entry", "bad_day", "bad_entry", "fields"]
    out = [r["line"] for r in profile_lines(parse_profile_lines(df)).collect()]
    assert sorted(out) == sorted(
        [
            "u2#(0,1,0.250)\t([11,15],3,0.750)#20170207",
            "u3#([31,),1,1.000)#20161201",
            "u4##20170210",
            "u5#(10,2,0.500)\t(2,2,0.500)#20170101",
        ]
    )


def test_profile_line_orders_labels_as_text(spark):
    entries = [(b, 1, 71) for b in (0, 1, 2, 9, 10, 11, 16, 31)]
    df = spark.createDataFrame([("a", entries, dt.date(2017, 1, 2))], PROFILE_SCHEMA)
    line = profile_lines(df).first()["line"]
    labels = [e[1:].rsplit(",", 2)[0] for e in line.split("#")[1].split("\t")]
    assert labels[:3] == ["0", "1", "10"] and labels[-3:] == ["[11,15]", "[16,30]", "[31,)"]


def test_null_share_and_null_list_export(spark):
    df = spark.createDataFrame(
        [("a", [(0, 1, None)], dt.date(2017, 1, 2)), ("b", None, dt.date(2017, 1, 3))], PROFILE_SCHEMA
    )
    assert sorted(r["line"] for r in profile_lines(df).collect()) == ["a#(0,1,0.000)#20170102", "b##20170103"]


def test_score_lines(spark):
    df = spark.createDataFrame(
        [("u3", dt.date(2016, 12, 1), 91, 1.0, 0), ("u9", dt.date(2017, 1, 1), 3, 0.75, 2)],
        "user_id string, last_day date, idle_days int, probability double, tier int",
    )
    assert sorted(r["line"] for r in score_lines(df).collect()) == ["u3#20161201#91#1.0#0", "u9#20170101#3#0.75#2"]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_round_trip_of_history(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    history = read_table(spark, root, "gap_history")
    back = m.profile_text_round_trip(spark, root)
    want = sorted(
        (
            r["user_id"],
            sorted((e["bucket"], e["gap_count"], e["share_milli"] or 0) for e in (r["buckets"] or [])),
            r["last_day"],
        )
        for r in history.collect()
    )
    got = sorted((r["user_id"], [tuple(e) for e in r["buckets"]], r["last_day"]) for r in back.collect())
    assert got == want


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_quarantine_laws(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    lines = read_table(spark, root, "cargo_post_lines")
    assert m.rejected_feed_lines(spark, root).count() + m.feed_activity(spark, root).count() == lines.count()
    plines = read_table(spark, root, "profile_lines")
    imported, rejected = m.imported_profiles(spark, root).count(), m.rejected_profile_lines(spark, root)
    assert imported == plines.where("trim(line) <> ''").count()  # every record of these tables
    assert rejected.where("reason <> 'bad_entry'").count() + imported == plines.count()


def test_odd_entries_cost_no_record(spark):
    """Made-up lines: zero counts and shares above 1 are imported and reported."""
    lines = [
        "a#(0,0,0.000)\t([31,),2,1.2795)#20170301",
        "b#(3,1,12)#20170301",
        "c#(3,1,0.9994999999999999999999)#20170301",
        "d#(3,-1,0.5)#20170301",
        "e#(3,99999999999999999999,0.5)#20170301",
        "f#(3,1,9999999.5)#20170301",
        "g#(12,1,0.5)#20170301",
    ]
    got = {r["user_id"]: [tuple(e) for e in r["buckets"]] for r in parse_profile_lines(_lines(spark, lines)).collect()}
    assert got == {"a": [(0, 0, 0), (31, 2, 1280)], "b": [(3, 1, 12000)], "c": [(3, 1, 999)]}
    assert profile_line_rejects(_lines(spark, lines)).count() == 7


def test_share_mismatch_audit(spark):
    lines = [
        "a#(0,1,0.950)\t(1,1,0.050)#20170301",
        "b#(0,1,0.33)\t(1,2,0.67)#20170301",
        "c#(0,1,0.125)\t(1,7,0.880)#20170301",
        "d##20170301",
    ]
    records = parse_profile_lines(_lines(spark, lines), with_shares=True)
    got = {r["user_id"]: (r["gap_total"], round(r["max_error"], 6)) for r in share_mismatches(records).collect()}
    assert got == {"a": (2, 0.45)}


def test_text_jobs_on_partitioned_feed(spark, tmp_path):
    feed_root = str(tmp_path / "feed")
    posts = [
        (POST.format(user="u1", day="20170503"), 20170503),
        (POST.format(user="u1", day="20170505"), 20170505),
        (POST.format(user="u1", day="20170501"), 20170506),
        (POST.format(user="u1", day="20170516"), 20170516),
        (POST.format(user="u2", day="20170510"), 20170510),
        (POST.format(user="u3", day="20170510"), 20170510),
    ]
    spark.createDataFrame(posts, "line string, dt int").write.partitionBy("dt").text(feed_root)
    user_root = str(tmp_path / "users")
    users = ["#".join([u, "x", "x", "x", t] + ["x"] * 45) for u, t in [("u1", "2"), ("u2", "2"), ("u3", "1")]]
    _lines(spark, users).write.text(user_root)

    rows = feed.read_activity_partitions(spark, feed_root, "20170502", "20170515")
    assert "PartitionFilters: [isnotnull(dt" in plan_text(rows)
    got = sorted((r["user_id"], r["day"], r["dt"]) for r in rows.collect())
    assert got == [
        ("u1", day("20170501"), 20170506),
        ("u1", day("20170503"), 20170503),
        ("u1", day("20170505"), 20170505),
        ("u2", day("20170510"), 20170510),
        ("u3", day("20170510"), 20170510),
    ]
    built = build_profile_text(spark, feed_root, user_root, 20170502, 20170515, str(tmp_path / "b"))
    assert sorted(r["line"] for r in built.collect()) == [
        "u1#(1,2,1.000)#20170505",
        "u2##20170510",
    ]
    hist_root = str(tmp_path / "h")
    _lines(spark, ["u1#(3,2,1.000)#20170401", "u9#([31,),1,1.000)#20170101"]).write.text(hist_root)
    merged = update_profile_text(spark, str(tmp_path / "b"), hist_root, str(tmp_path / "u"))
    assert sorted(r["line"] for r in merged.collect()) == [
        "u1#(1,2,0.500)\t(3,2,0.500)#20170505",
        "u2##20170510",
        "u9#([31,),1,1.000)#20170101",
    ]
    scored = score_profile_text(spark, str(tmp_path / "u"), "2017-05-07", str(tmp_path / "s"))
    assert sorted(r["line"] for r in scored.collect()) == ["u9#20170101#125#1.0#0"]
    with pytest.raises(ValueError):
        build_profile_text(spark, feed_root, user_root, 20170502, 20170515, feed_root + "/dt=20170503")
