"""Run a predefined corpus query: ``python -m adyield.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adyield.llm.queries import QUERIES
from adyield.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m adyield.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"adyield {args.query.__name__}"
    )
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
