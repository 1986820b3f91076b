"""Command line: run a report over a folder holding the three tables.

    python -m jobtrail failure-report --data DIR --out DIR [--task ID ...] [--limit 400]
    python -m jobtrail slowest-tasks --data DIR --out DIR [--start TS] [--end TS] [--limit 100]
    python -m jobtrail exploration --data DIR --out DIR [--task ID ...]

Under spark-submit the cluster's session is used; run with plain ``python``, PySpark
starts a local one.  Every report writes into ``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from jobtrail.operators import tasks
from jobtrail.plans import reports
from jobtrail.sources import readers, sinks


def _session() -> SparkSession:
    """The session spark-submit configured, or a local one when run with plain python."""
    return SparkSession.getActiveSession() or SparkSession.builder.appName("jobtrail").getOrCreate()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m jobtrail", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    failure = commands.add_parser("failure-report", help="failed jobs' timelines, pre-failure and slowest rows, one folder per path")
    failure.add_argument("--task", type=int, action="append", help="task id; repeat for several (default: all)")
    failure.add_argument("--limit", type=int, default=400, help="slowest rows kept per task")

    slowest = commands.add_parser("slowest-tasks", help="completed user tasks of a period ranked by duration")
    slowest.add_argument("--start", default=tasks.DEFAULT_PERIOD_START)
    slowest.add_argument("--end", default=tasks.DEFAULT_PERIOD_END)
    slowest.add_argument("--limit", type=int, default=tasks.SLOWEST_TASKS_LIMIT)

    exploration = commands.add_parser("exploration", help="cohort rows with site efficiency, as Parquet and string arrays")
    exploration.add_argument("--task", type=int, action="append", help="task id; repeat for several (default: all)")

    for command in (failure, slowest, exploration):
        command.add_argument("--data", required=True, help="folder holding the three tables as Parquet")
        command.add_argument("--out", required=True, help="new folder for the outputs")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or _session()
    if args.command == "failure-report":
        log = readers.status_log_from_dir(spark, args.data)
        jobs = readers.jobs_from_dir(spark, args.data)
        rows = reports.failure_report(log, jobs, args.out, args.task, args.limit)
        print(f"{rows.count()} timeline rows of failed jobs written under {args.out}")
    elif args.command == "slowest-tasks":
        ranking = tasks.slowest_user_tasks(readers.tasks_from_dir(spark, args.data), args.start, args.end, args.limit)
        sinks.write_csv(ranking, args.out)
        print(f"ranking of tasks started in [{args.start}, {args.end}) written to {args.out}")
    else:
        log = readers.status_log_from_dir(spark, args.data)
        jobs = readers.jobs_from_dir(spark, args.data)
        rows = reports.task_exploration(log, jobs, args.task)
        rows.write.mode("errorifexists").partitionBy("cohort").parquet(f"{args.out}/rows")
        reports.cohort_string_export(spark.read.parquet(f"{args.out}/rows").select(*rows.columns), args.out)
        print(f"exploration cohorts written under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
