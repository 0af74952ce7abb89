"""Run a query from the command line, or list the queries."""

import argparse
import inspect
from collections.abc import Sequence

from quintet.catalog import QUERY_PACKAGES, discover_queries
from quintet.session import build_session
from quintet.sources.store import VersionedTable


def main(
    argv: Sequence[str] | None = None, subjects: Sequence[str] = QUERY_PACKAGES
) -> None:
    queries = discover_queries(subjects)
    parser = argparse.ArgumentParser(prog="python -m quintet", description=__doc__)
    parser.add_argument(
        "query", nargs="?", help="the query to run; leave it out to list them"
    )
    parser.add_argument("--data", help="the folder that holds the input tables")
    parser.add_argument(
        "--out",
        help="the folder for the table 'result' and whatever else the query stores",
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; not needed under spark-submit",
    )
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    args = parser.parse_args(argv)

    if args.query is None:
        for name, query in queries.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.query not in queries:
        parser.error(
            f"there is no query {args.query}; run without arguments for a list"
        )
    if args.data is None:
        parser.error("--data is required to run a query")

    spark = build_session(args.master)
    query = queries[args.query]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.out)
        if accepts_out_dir
        else query(spark, args.data)
    )
    if args.out:
        result = VersionedTable(spark, f"{args.out}/result").replace(result)
    result.show(args.show, truncate=48)


if __name__ == "__main__":
    main()
