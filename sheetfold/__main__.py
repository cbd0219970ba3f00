"""Run one sheetfold job from the command line.

    python -m sheetfold <job> <data_dir> [--output PATH] [--show N] [--master URL]

``<job>`` is the name of a job function in ``sheetfold.plans.wide_reports``,
``sheetfold.plans.workbooks`` or ``sheetfold.plans.streams`` (for example ``monthly_facts``,
``load_workbooks`` or ``stream_drop_folder``). With ``--output`` the result is written as Parquet;
otherwise its first rows are shown.

Two commands work on a real folder of workbooks and write the tables below ``--output``:

    python -m sheetfold load_folder <folder> --output PATH
    python -m sheetfold watch_folder <folder> --output PATH --taken PATH --work PATH [--once]

``watch_folder`` looks every 30 seconds and moves what it takes to ``--taken``; ``--work`` keeps its progress.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sheetfold.plans import streams, wide_reports, workbooks
from sheetfold.session import build_session
from sheetfold.sinks.tables import ParquetTarget

JOB_MODULES = (wide_reports, workbooks, streams)
FOLDER_COMMANDS = ("load_folder", "watch_folder")


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return job
    return None


def job_names() -> list[str]:
    names = []
    for module in JOB_MODULES:
        for name, job in vars(module).items():
            if find_job(name) is job:
                names.append(name)
    return sorted(names)


def run_on_folder(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    watch = args.job == "watch_folder"
    if not (args.data_dir and args.output and (not watch or args.taken and args.work)):
        parser.error(f"{args.job} needs a folder, --output" + (", --taken and --work" if watch else ""))
    spark = build_session(f"sheetfold-{args.job}", master=args.master)
    target = ParquetTarget(args.output)
    if watch:
        streams.watch_folder(spark, args.data_dir, args.taken, target, args.work, args.once).awaitTermination()
    else:
        workbooks.load_folder(spark, args.data_dir, target)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sheetfold", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--taken", help="watch_folder: where workbooks that were taken move")
    parser.add_argument("--work", help="watch_folder: folder that keeps the progress of the watch")
    parser.add_argument("--once", action="store_true", help="watch_folder: take what is waiting and stop")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job in FOLDER_COMMANDS:
        return run_on_folder(parser, args)
    job = find_job(args.job)
    if job is None or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; 'list' prints the jobs")
    spark = build_session(f"sheetfold-{args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
