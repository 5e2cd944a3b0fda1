"""Command line: run one job over a source folder and write or show its result.

    python -m reelgrid list
    python -m reelgrid run seasonal_picks --source /data/movies [--output /out/picks.parquet] [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys

from reelgrid.plans import analytics, curation, models, publishing, quality, refresh, seasonal, steps, streams, teams

_MODULES = (curation, seasonal, quality, analytics, publishing, refresh, streams, models, steps, teams)


def available_jobs() -> dict:
    """Every job of `reelgrid.plans`, by name without the `_job` suffix."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder with movies, ratings, genome_scores and genome_tags Parquet files")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    run.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    run.add_argument("--checkpoint-dir", help="shared folder for published tables and checkpoints")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            summary = " ".join((jobs[name].__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m reelgrid list`")

    from reelgrid.plans.refresh import ContractViolation, strict_refresh
    from reelgrid.session import build_session

    spark = build_session(f"reelgrid-{args.job}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    try:
        # On the command line a strict refresh reports a failed check by its exit code too.
        result = (strict_refresh if args.job == "refresh_fail_fast" else jobs[args.job])(spark, args.source)
    except ContractViolation as failed:
        failed.report.show(200, truncate=False)
        print(failed, file=sys.stderr)
        return 1
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
