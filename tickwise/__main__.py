"""Run one job from the command line and write its result as Parquet.

    python -m tickwise crossovers /data/landed /data/out/crossovers
    python -m tickwise --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickwise.plans import analytics, context, explore, feeds, loads, membership, registry, signals, trading

MODULES = (signals, trading, analytics, explore, feeds, loads, registry, membership, context)


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?", help="output folder (Parquet); omit to print the first rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from tickwise.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
