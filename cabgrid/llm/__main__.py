"""Run one of the corpus queries on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from cabgrid.llm import queries
from cabgrid.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, then write the result as Parquet or show its first rows."""
    queries_by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m cabgrid.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<26}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; else show the first rows",
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
