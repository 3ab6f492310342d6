"""Run a job over a folder of tables and write its result.

    python -m logtally campaign_report --tables /data/tables --output /data/out/report
    python -m logtally campaign_report_since --param since=1773187200000 --tables ... --output ...
    python -m logtally --list

Jobs are the ``<name>_job(spark, tables_dir)`` functions of ``logtally.plans``.
The result is written as Parquet (or CSV, JSON) and the write fails if the
output exists unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import sys

from logtally.plans import audiences, files, journeys, logs, members, model, reports, vocabulary, words
from logtally.session import job_session

MODULES = [reports, words, vocabulary, members, audiences, journeys, logs, files, model]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def _parse_param(text: str) -> tuple[str, object]:
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m logtally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="job parameter, such as since=1773187200000 or status=bounced",
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(len(n) for n in jobs)
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    if not args.tables or not args.output:
        parser.error("--tables and --output are required")
    params = dict(_parse_param(p) for p in args.param)
    spark = job_session(f"logtally-{args.job}")
    result = jobs[args.job](spark, args.tables, **params)
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
