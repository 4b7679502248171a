"""CLI entry point: ``python -m orderlens.llm <query> --input FOLDER [--save FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from orderlens.llm import queries
from orderlens.session import build_session

QUERIES = (
    queries.near_duplicates,
    queries.piece_encoding,
    queries.balanced_shards,
    queries.quality_rules,
    queries.page_text,
    queries.url_verdicts,
    queries.secret_spans,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, and save its result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="orderlens.llm", description="Corpus queries on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        sub = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        sub.add_argument("--input", required=True, help="folder that holds the tables")
        sub.add_argument(
            "--save", help="new Parquet folder for the result, instead of showing it"
        )
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
