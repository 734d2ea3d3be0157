"""The command-line jobs write what the library functions return."""

import datetime as dt

import pytest

from lapse.__main__ import main
from lapse.plans import marketplace as m
from tests.helpers import rows_of


def test_daily_and_score_commands(spark, sf01, tmp_path):
    p, s = str(tmp_path / "p"), str(tmp_path / "s")
    main(["daily", "--root", sf01, "--as-of", "2017-05-31", "--profiles-out", p, "--scores-out", s])
    assert rows_of(spark.read.parquet(s)) == rows_of(m.daily_run(spark, sf01))
    s2 = str(tmp_path / "s2")
    main(["score", "--profiles", p, "--as-of", "2017-05-31", "--scores-out", s2])
    assert rows_of(spark.read.parquet(s2)) == rows_of(spark.read.parquet(s))


def test_backfill_command(spark, sf01, tmp_path):
    p, s = str(tmp_path / "p"), str(tmp_path / "s")
    main(["backfill", "--root", sf01, "--start", "20170502", "--end", "20170515",
          "--profiles-out", p, "--scores-out", s])
    assert rows_of(spark.read.parquet(s)) == rows_of(m.backfill_run(spark, sf01))
    assert dt.date(2017, 5, 15) >= max(r["last_day"] for r in spark.read.parquet(p).collect())


def test_score_command_refuses_its_input(spark, sf01, tmp_path):
    p = str(tmp_path / "p")
    main(["backfill", "--root", sf01, "--start", "20170502", "--end", "20170515",
          "--profiles-out", p, "--scores-out", str(tmp_path / "s")])
    with pytest.raises(ValueError):
        main(["score", "--profiles", p, "--as-of", "2017-05-31", "--scores-out", p + "/x"])


def test_rolling_command(spark, sf001, tmp_path):
    out = str(tmp_path / "o")
    main(["rolling", "--root", sf001, "--as-of", "2017-05-31", "--windows", "2", "--out", out])
    last = spark.read.parquet(f"{out}/window-002-20170501-20170531")
    assert last.count() >= spark.read.parquet(f"{sf001}/gap_history.parquet").select("user_id").distinct().count()


def test_alerts_command(spark, sf001, tmp_path):
    a, c = str(tmp_path / "a"), str(tmp_path / "c")
    outs = ["--alerts-out", a, "--churned-out", c]
    main(["alerts", "--root", sf001, "--as-of", "2017-05-31", *outs])
    assert rows_of(spark.read.parquet(a)) == rows_of(m.full_history_churn(spark, sf001)) != []
    with pytest.raises(ValueError):
        main(["alerts", "--root", sf001, "--as-of", "2017-05-31", "--churned", c, *outs])
    outs = ["--alerts-out", a, "--churned-out", c + "2"]
    main(["alerts", "--root", sf001, "--as-of", "2017-05-31", "--churned", c, *outs])
    assert spark.read.parquet(a).count() == 0
    assert rows_of(spark.read.parquet(c + "2")) == rows_of(spark.read.parquet(c))


def test_text_commands(spark, sf001, tmp_path):
    feed, users, new, merged, scores = (str(tmp_path / n) for n in ("f", "u", "n", "m", "s"))
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    read("cargo_post_lines").write.partitionBy("dt").text(feed)
    read("shipper_lines").select("line").write.text(users)
    main(["build-text", "--feed", feed, "--users", users, "--start", "20170301", "--end", "20170531", "--out", new])
    main(["update-text", "--recent", new, "--history", new, "--out", merged])
    ids = lambda path: {r.value.split("#")[0] for r in spark.read.text(path).collect()}
    assert ids(new) == ids(merged) != set()
    main(["score-text", "--profiles", merged, "--as-of", "2017-08-31", "--out", scores])
    assert ids(scores) <= ids(merged) and ids(scores)
