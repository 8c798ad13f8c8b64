"""Command-line interface for running a corpus query on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from feedtide.llm import queries
from feedtide.session import build_session, remove_scratch

QUERIES = (
    queries.document_languages,
    queries.duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.document_scores,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.hilbert_shards,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m feedtide.llm", description="Prepare documents for training."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        command.add_argument("--data", required=True, help="folder holding the tables")
        command.add_argument(
            "--output", required=True, help="new folder for the result, in Parquet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"feedtide {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)
    remove_scratch(spark)


if __name__ == "__main__":
    main()
