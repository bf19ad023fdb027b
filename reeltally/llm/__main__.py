"""Run one corpus query on a data folder and write its rows as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reeltally.llm import queries
from reeltally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query for name, query in functions if inspect.getmodule(query) is queries
    }
    parser = argparse.ArgumentParser(
        prog="reeltally.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of those below"
    )
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    registry[args.name](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
