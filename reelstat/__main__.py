"""Run one job on a table folder: ``python -m reelstat JOB FOLDER [--out PATH] [--rows N]``.

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet. The two report jobs show or write every named section. Use ``--list`` to see the jobs. Under spark-submit the
session comes from the submission; otherwise a default session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstat import jobs
from reelstat.plans import reports
from reelstat.session import release_all

# Report jobs print or write every named section, not only the section counts.
REPORTS = {
    "strict_report": lambda spark, folder: reports.strict_report(jobs.read_table(spark, folder, jobs.FILMS)),
    "imputing_report": lambda spark, folder: reports.imputing_report(
        jobs.read_table(spark, folder, jobs.FILMS)),
}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from --list and a table folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"reelstat-{args.job}").getOrCreate()
    if args.job in REPORTS:
        report = REPORTS[args.job](spark, args.folder)
        if args.out:
            report.write(args.out)
        else:
            report.show(args.rows)
    else:
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    release_all()
    return 0


if __name__ == "__main__":
    sys.exit(main())
