"""Run one job from the command line and write its result as Parquet.

    python -m txledger daily_totals /data/ledger-tables /data/out/daily_totals
    python -m txledger --list
"""

import argparse
import sys

from txledger.plans import batch, streams, upkeep
from txledger.session import build_session


def _jobs() -> dict:
    found = {}
    for module in (batch, streams, upkeep):
        for name in dir(module):
            job = getattr(module, name)
            if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
                found[name] = job
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m txledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the ledger tables as Parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet); omitted: show 20 rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(f"txledger-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
