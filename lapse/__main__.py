"""Run the production jobs from the command line or ``spark-submit``.

    python -m lapse daily    --root R --as-of 2017-05-31 --profiles-out P --scores-out S
    python -m lapse backfill --root R --start 20170502 --end 20170515 --profiles-out P --scores-out S
    python -m lapse score    --profiles P --as-of 2017-05-31 --scores-out S
    python -m lapse rolling  --root R --as-of 2017-05-31 --windows 6 --out O
    python -m lapse alerts   --root R --as-of 2017-05-31 --churned C --alerts-out A --churned-out C2
    python -m lapse build-text  --feed F --users U --start 20170501 --end 20170531 --out T
    python -m lapse update-text --recent T --history H --out T2
    python -m lapse score-text  --profiles T2 --as-of 2017-05-31 --out S

``R`` holds the tables as ``<name>.parquet`` (``cargo_posts``, ``shippers``,
``gap_history``).  The daily run reads the history from ``--history`` when
given (for example the previous run's ``--profiles-out``), else from
``R/gap_history.parquet``.  The rolling update folds ``--windows`` windows of
``--days`` days up to the run date into the history in turn.  The text jobs
read and write folders of delimited lines; ``F`` holds daily ``dt=`` folders.
Outputs are replaced; a path that is, contains or
lies in an input is refused.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import SparkSession

from lapse.functions.columns import as_date
from lapse.operators.activity import posting_activity
from lapse.operators.scoring import score_records
from lapse.plans.jobs import (
    build_profiles,
    run_backfill,
    run_daily,
    run_rolling_update,
    score_profiles,
)
from lapse.plans.outreach import run_alerts
from lapse.plans.text_jobs import build_profile_text, score_profile_text, update_profile_text
from lapse.sources.storage import read_table, table_path, write_and_reload


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    daily = sub.add_parser("daily", help="build the trailing window, update, score")
    daily.add_argument("--root", required=True)
    daily.add_argument("--as-of", required=True)
    daily.add_argument("--days", type=int, default=30)
    daily.add_argument("--history")
    daily.add_argument("--profiles-out", required=True)
    daily.add_argument("--scores-out", required=True)

    backfill = sub.add_parser("backfill", help="build a fixed range with no history, score")
    backfill.add_argument("--root", required=True)
    backfill.add_argument("--start", required=True)
    backfill.add_argument("--end", required=True)
    backfill.add_argument("--as-of", help="run date of the scores; default the day after --end")
    backfill.add_argument("--profiles-out", required=True)
    backfill.add_argument("--scores-out", required=True)

    score = sub.add_parser("score", help="score stored profiles")
    score.add_argument("--profiles", required=True)
    score.add_argument("--as-of", required=True)
    score.add_argument("--scores-out", required=True)

    rolling = sub.add_parser("rolling", help="fold consecutive windows into the history")
    rolling.add_argument("--root", required=True)
    rolling.add_argument("--as-of", required=True)
    rolling.add_argument("--days", type=int, default=30)
    rolling.add_argument("--windows", type=int, required=True)
    rolling.add_argument("--out", required=True)

    alerts = sub.add_parser("alerts", help="report users who became at risk since the last run")
    alerts.add_argument("--root", required=True)
    alerts.add_argument("--as-of", required=True)
    alerts.add_argument("--churned")
    alerts.add_argument("--alerts-out", required=True)
    alerts.add_argument("--churned-out", required=True)

    texts = {
        "build-text": ("profile text from feed text", ("--feed", "--users", "--start", "--end")),
        "update-text": ("fold recent profile text into older text", ("--recent", "--history")),
        "score-text": ("score text from profile text", ("--profiles", "--as-of")),
    }
    for name, (help_, options) in texts.items():
        job = sub.add_parser(name, help=help_)
        for option in (*options, "--out"):
            job.add_argument(option, required=True)
    return parser


def _run_text_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "build-text":
        build_profile_text(spark, args.feed, args.users, args.start, args.end, args.out)
    elif args.job == "update-text":
        update_profile_text(spark, args.recent, args.history, args.out)
    else:
        score_profile_text(spark, args.profiles, args.as_of, args.out)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lapse-{args.job}").getOrCreate()
    if args.job.endswith("-text"):
        _run_text_job(spark, args)
        return
    if args.job == "score":
        scores = score_profiles(spark.read.parquet(args.profiles), args.as_of)
        write_and_reload(spark, scores, args.scores_out, inputs=[args.profiles])
        return
    posts = read_table(spark, args.root, "cargo_posts")
    users = read_table(spark, args.root, "shippers").select("user_id", "user_type")
    inputs = [table_path(args.root, "cargo_posts"), table_path(args.root, "shippers")]
    if args.job == "daily":
        end = as_date(args.as_of)
        activity = posting_activity(posts, start=end - _dt.timedelta(days=args.days), end=end)
        history_path = args.history or table_path(args.root, "gap_history")
        run_daily(
            spark,
            activity,
            users,
            spark.read.parquet(history_path),
            end,
            args.profiles_out,
            args.scores_out,
            args.days,
            inputs=[*inputs, history_path],
        )
        return
    if args.job == "rolling":
        ends = [as_date(args.as_of) - _dt.timedelta(days=args.days * k) for k in range(args.windows, -1, -1)]
        run_rolling_update(
            spark,
            posting_activity(posts, start=ends[0], end=ends[-1]),
            users,
            read_table(spark, args.root, "gap_history"),
            list(zip(ends, ends[1:])),
            args.out,
            inputs=[*inputs, table_path(args.root, "gap_history")],
        )
        return
    if args.job == "alerts":
        profiles = build_profiles(posting_activity(posts, end=args.as_of), users)
        run_alerts(
            spark,
            score_records(profiles, args.as_of),
            spark.read.parquet(args.churned) if args.churned else None,
            args.alerts_out,
            args.churned_out,
            inputs=[*inputs, args.churned] if args.churned else inputs,
        )
        return
    start, end = as_date(args.start), as_date(args.end)
    as_of = as_date(args.as_of) if args.as_of else end + _dt.timedelta(days=1)
    run_backfill(
        spark,
        posting_activity(posts, start=start, end=end),
        users,
        args.profiles_out,
        args.scores_out,
        as_of,
        inputs=inputs,
    )


if __name__ == "__main__":
    main()
