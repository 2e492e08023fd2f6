"""Run one of the corpus queries on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from boroscope.llm import queries
from boroscope.session import MODE_SETTINGS, get_or_create_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}",
        description=__doc__,
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=list(QUERIES), metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument("--mode", choices=list(MODE_SETTINGS), default="local")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_or_create_session(args.mode), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
