"""Run a job from the command line.

    python -m tidepool list
    python -m tidepool <job> <tables_dir> [--out PATH] [--rows N]

Without ``--out`` the first rows are printed; with it the result is written as parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tidepool.plans


def jobs() -> dict:
    """Every documented function in ``tidepool.plans`` taking ``(spark, tables_dir, ...)`` and
    returning a DataFrame."""
    found = {}
    for mod in pkgutil.iter_modules(tidepool.plans.__path__):
        m = importlib.import_module(f"tidepool.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame and fn.__doc__:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error("give a job name (see 'list') and the folder holding the feed tables")
    from tidepool.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    df = registry[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
