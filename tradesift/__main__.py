"""Command line: run one job over a folder of tables.

    python -m tradesift list
    python -m tradesift <job> <tables_dir> [--show N] [--out PATH]
    python -m tradesift run <store_dir> <inbox_dir> [--at TIME]

``run`` is the daily run: it loads the inbox folder's new files into the store's lasting tables,
builds, checks and sweeps, and exits with an error that names what failed.
``--out`` writes the result as Parquet; otherwise the first N rows are shown.
Jobs that publish or append use ``spark.tradesift.warehouse`` (or the
session's ``spark.checkpoint.dir``) as their shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tradesift import jobs
from tradesift.plans import build
from tradesift.session import build_session
from tradesift.sources.store import TableStore


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradesift")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("inbox_dir", nargs="?")
    parser.add_argument("--at", help="time of the run (UTC), now by default")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    catalog = available_jobs()
    if args.job == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job == "run" and args.inbox_dir:
        now = dt.datetime.fromisoformat(args.at) if args.at else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        store = TableStore(build_session("tradesift-run", master=args.master), args.tables_dir, schemas=build.STORE_SCHEMAS)
        build.daily_folder_run(store, args.inbox_dir, now, now.date()).show(truncate=False)
        return
    if args.job not in catalog or not args.tables_dir:
        parser.error("give a job name from 'list' and a tables folder")
    spark = build_session(f"tradesift-{args.job}", master=args.master)
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
