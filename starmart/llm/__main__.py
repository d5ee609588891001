"""Run one corpus query on a data folder and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="folder of the Parquet tables")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
