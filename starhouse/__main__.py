"""Run one named job from the command line.

    python -m starhouse --list
    python -m starhouse top_sellers /data/feeds
    python -m starhouse silver_products /data/feeds --as-of 2024-01-15 --output /data/silver/products
"""

from __future__ import annotations

import argparse
import inspect

from starhouse import jobs
from starhouse.session import build_session


def job_table() -> dict[str, str]:
    """Job name to the first line of its docstring, for every public job taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
            out[name] = (inspect.getdoc(fn) or "").split("\n")[0]
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starhouse", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the feeds as <feed>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--as-of", help="load date (yyyy-MM-dd) for jobs that stamp one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    table = job_table()
    if args.list or not args.job:
        for name, doc in sorted(table.items()):
            print(f"{name:32s} {doc}")
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing feeds folder")
    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
