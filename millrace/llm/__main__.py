"""Run a single operator on a corpus directory: ``python -m millrace.llm QUERY --data-dir FOLDER``."""

import inspect
from argparse import ArgumentParser

from millrace.llm import queries
from millrace.session import build_session
from millrace.sources.parquet import write_parquet


def main() -> None:
    parser = ArgumentParser("millrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            query_parser = subparsers.add_parser(name, help=query.__doc__)
            query_parser.set_defaults(query=query)
            query_parser.add_argument(
                "--data-dir",
                required=True,
                help="a folder with each table as <name>.parquet",
            )
            query_parser.add_argument(
                "--output",
                help="a new folder for all rows; without it the first are shown",
            )
    args = parser.parse_args()
    with build_session(f"millrace {args.query.__name__}") as spark:
        result = args.query(spark, args.data_dir)
        if args.output:
            write_parquet(result, args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()
