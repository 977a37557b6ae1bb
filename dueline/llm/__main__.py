"""Command-line interface for the corpus queries: ``python -m dueline.llm NAME --tables DIR``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dueline.llm import queries
from dueline.session import build_session
from dueline.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, optionally write its result, and print the first rows."""
    parser = ArgumentParser(
        prog="dueline.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, _is_query):
        command = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        command.set_defaults(query=query)
        command.add_argument(
            "--tables", required=True, help="folder of corpus tables in Parquet"
        )
        command.add_argument("--output", help="store the result here, as Parquet")
        command.add_argument(
            "--master", help="Spark master (default: that of spark-submit)"
        )
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(args.master), args.tables
    )
    (write_table(result, args.output) if args.output else result).show(truncate=60)


def _is_query(member: object) -> bool:
    expected = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return inspect.isfunction(member) and inspect.get_annotations(member) == expected


if __name__ == "__main__":
    main()
