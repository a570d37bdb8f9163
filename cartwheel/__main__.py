"""Command line: run one query over a folder of landed tables.

    python -m cartwheel QUERY FOLDER [--out PATH] [--show N] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.
"""

from __future__ import annotations

import argparse

from .plans import queries
from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel")
    parser.add_argument("query", help="query name, e.g. daily_revenue_trend")
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    fn = getattr(queries, args.query, None)
    if fn is None or args.query.startswith("_"):
        parser.error(f"unknown query {args.query!r}")
    spark = build_session(args.master)
    df = fn(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
