"""Run one job over a folder of tables.

    python -m listory JOB ROOT [--show N] [--write PATH] [--master URL]

JOB is any job in :mod:`listory.plans.jobs` (e.g. ``profile_schema``,
``clean_pipeline``, ``load_pipeline``, ``search_adverts``, ``dq_report``);
ROOT holds the ``listing_feed`` table and the warehouse tables.  The result is
shown, or written as Parquet to a new folder with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect

from listory.plans import jobs
from listory.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m listory", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=available_jobs(), metavar="JOB")
    parser.add_argument("root", help="folder holding the feed and warehouse tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
