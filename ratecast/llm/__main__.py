"""Run a corpus query and write the result. Use ``python -m ratecast.llm --help`` to list the queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ratecast.llm import queries
from ratecast.session import build_session
from ratecast.sources.tables import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ratecast.llm",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder that holds the tables as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="folder that the result is written into",
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the environment"
    )
    args = parser.parse_args(argv)
    write_table(
        QUERIES[args.name](build_session(args.master), args.data),
        f"{args.output}/{args.name}",
    )


if __name__ == "__main__":
    main()
