"""Command line: list the queries, or run one over a data folder.

    python -m trackflow list
    python -m trackflow run QUERY DATA_DIR [--show N | --out PATH] [--master local[8]]
                                           [--set NAME=VALUE ...]

``--set`` passes a keyword parameter to the query, for example
``--set width_s=10 --set device_timeout_s=1800`` or ``--set k=50``.
"""

from __future__ import annotations

import argparse
import sys

from trackflow.catalog import all_queries


def _parameter(item: str) -> tuple[str, object]:
    """``name=value`` with the value read as an int, a float or text."""
    name, _, text = item.partition("=")
    for convert in (int, float):
        try:
            return name, convert(text)
        except ValueError:
            pass
    return name, text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trackflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    run.add_argument("--master", help="Spark master, for example local[8]; default from the environment")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="query parameter")
    args = parser.parse_args(argv)

    queries = all_queries()
    if args.command == "list":
        for name, fn in queries.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see `python -m trackflow list`", file=sys.stderr)
        return 2
    from trackflow.session import build_session

    params = dict(_parameter(item) for item in args.set)
    spark = build_session(args.master)
    result = queries[args.query](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
