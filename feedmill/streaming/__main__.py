"""Run one of the pipeline's streaming jobs.

    python -m feedmill.streaming ingest    --landing DIR --tables DIR --store DIR --checkpoint DIR
    python -m feedmill.streaming transform --raw DIR     --tables DIR --store DIR --checkpoint DIR
    python -m feedmill.streaming pipeline  --landing DIR --tables DIR --store DIR --checkpoint DIR

``--tables`` is the folder of base tables the store starts from.  The job
runs every five minutes by default; ``--until-caught-up`` processes what is
there and stops.  Restarting with the same ``--checkpoint`` and ``--store``
continues where the job stopped.
"""

from __future__ import annotations

import argparse

from feedmill.session import build_session
from feedmill.store import TableStore
from feedmill.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedmill.streaming")
    parser.add_argument("job", choices=["ingest", "transform", "pipeline"])
    parser.add_argument("--landing", help="landing folder (ingest, pipeline)")
    parser.add_argument("--raw", help="folder of raw document files (transform)")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--store", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", default=jobs.SCHEDULE)
    parser.add_argument("--max-files", type=int, default=None)
    parser.add_argument("--until-caught-up", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, f"feedmill-{args.job}")
    store = TableStore(spark, args.store, base_folder=args.tables)
    common = dict(available_now=args.until_caught_up, interval=args.interval,
                  max_files=args.max_files)
    if args.job == "ingest":
        query = jobs.ingest_files(spark, args.landing, store, args.checkpoint, **common)
    elif args.job == "transform":
        query = jobs.transform_documents(spark, args.raw, store, args.checkpoint, **common)
    else:
        query = jobs.feed_end_to_end(spark, args.landing, store, args.checkpoint, **common)
    query.awaitTermination()


if __name__ == "__main__":
    main()
