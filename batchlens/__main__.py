"""Command line: run one job over a data folder and write its result as a new table version.

    python -m batchlens list
    python -m batchlens run <job> <data_dir> <out_path> [--checkpoint-dir DIR]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from batchlens.plans import catalog_jobs, matching_jobs, report_jobs, stage_jobs, stream_jobs


def available_jobs() -> dict:
    jobs = {}
    for mod in (catalog_jobs, stage_jobs, matching_jobs, report_jobs, stream_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.endswith("_outputs"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and len(params) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_path")
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m batchlens list'", file=sys.stderr)
        return 2

    from batchlens.session import plant_session
    from batchlens.sources.sinks import write_table

    spark = plant_session(f"batchlens-{args.job}", checkpoint_dir=args.checkpoint_dir)
    folder = write_table(jobs[args.job](spark, args.data_dir), args.out_path)
    print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
