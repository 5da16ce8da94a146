"""Command-line interface. Run with ``python -m factorloom.llm <query> --data-dir ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from factorloom.llm import queries
from factorloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from ``factorloom.llm.queries`` on a corpus folder, and show or save its result."""
    module_members = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    queries_by_name = {
        name: function for name, function in module_members if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="factorloom.llm", description="Training data from a text corpus, on Spark."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True, help="corpus folder")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)

    result_df = queries_by_name[args.query](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
