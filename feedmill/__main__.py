"""Run one named query on a folder of tables and print or save its result.

    python -m feedmill QUERY FOLDER [--master local[8]] [--out PATH] [--rows N]
"""

from __future__ import annotations

import argparse

from feedmill.catalog import QUERIES
from feedmill.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = QUERIES[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
