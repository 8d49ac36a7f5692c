"""Run one corpus query: `python -m moundwork.llm QUERY --data TABLES [--output NEW_FOLDER]`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from moundwork.llm.queries import QUERIES
from moundwork.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moundwork.llm")
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
