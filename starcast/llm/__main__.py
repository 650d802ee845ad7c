"""CLI for running a corpus query. Run `python -m starcast.llm --help` to list the queries."""

import argparse
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import build_session
from starcast.storage.outputs import overwrite_table

QUERIES = (
    queries.language_id,
    queries.jaccard_join,
    queries.embedding_dedup,
    queries.curve_neighbours,
    queries.personal_data,
    queries.secret_scan,
    queries.url_filter,
    queries.bpe_round_trip,
    queries.edited_token_counts,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet, or show the first rows."""
    parser = argparse.ArgumentParser(
        "starcast.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="folder of documents, embeddings and pages"
        )
        subparser.add_argument("--output", help="where to write the result")
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.tables)
    if args.output:
        overwrite_table(result_df, args.output)
    else:
        result_df.show(100, truncate=40)


if __name__ == "__main__":
    main()
