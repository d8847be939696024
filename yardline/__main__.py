"""Command line: run one query or store every table.

    python -m yardline store --data DIR --out ROOT [--teams N] [--strict]
    python -m yardline refresh --data DIR --out ROOT --season N [--teams N]
    python -m yardline query NAME --data DIR [--out PATH] [--show N]
        [--season N] [--teams N] [--source NAME] [--limit N] [--adp-file FILE]
    python -m yardline list
"""

from __future__ import annotations

import argparse
import inspect
import json

from yardline.catalog import QUERIES
from yardline.session import build_session


QUERY_OPTIONS = {"season": int, "teams": int, "source": str, "limit": int, "adp_file": str}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="yardline")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    sub = parser.add_subparsers(dest="command", required=True)
    store = sub.add_parser("store", help="write every stored table under a root folder")
    store.add_argument("--data", required=True)
    store.add_argument("--out", required=True)
    store.add_argument("--teams", type=int, default=12)
    store.add_argument("--strict", action="store_true")
    refresh = sub.add_parser("refresh", help="store one season's totals and values again")
    refresh.add_argument("--data", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--season", type=int, required=True)
    refresh.add_argument("--teams", type=int, default=12)
    query = sub.add_parser("query", help="run one query")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("--data", required=True)
    query.add_argument("--out", help="write the result as Parquet here")
    query.add_argument("--show", type=int, default=20)
    for name, kind in QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=kind, help="for the queries that take it")
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    options = {}
    if args.command == "query":
        options = {name: getattr(args, name) for name in QUERY_OPTIONS if getattr(args, name) is not None}
        unknown = set(options) - set(inspect.signature(QUERIES[args.name]).parameters)
        if unknown:
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    if args.command == "store":
        from yardline.plans.jobs import store_all

        print(json.dumps(store_all(spark, args.data, args.out, teams=args.teams, strict=args.strict), indent=2))
        return
    if args.command == "refresh":
        from yardline.plans.jobs import refresh_season

        print(json.dumps(refresh_season(spark, args.data, args.out, args.season, teams=args.teams), indent=2))
        return
    df = QUERIES[args.name](spark, args.data, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
