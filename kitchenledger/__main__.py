"""Run one job from the command line.

    python -m kitchenledger JOB ROOT [--out PATH] [--show N]

JOB is a function name in ``kitchenledger.jobs`` (``--list`` prints them),
ROOT the folder holding the raw exports. With ``--out`` the result is written
as Parquet to PATH (replacing it); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from kitchenledger import jobs
from kitchenledger.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kitchenledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(f"kitchenledger-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
