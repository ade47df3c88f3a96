"""Command-line interface: ``python -m citeloom.llm <query> <data folder> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from citeloom.llm import queries
from citeloom.session import build_session
from citeloom.sources.warehouse import write_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.near_duplicate_components,
        queries.source_mix,
        queries.token_round_trip,
        queries.shard_assignment,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="citeloom.llm", description="Apply a text operator to a whole table."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("folder", help="holds documents.parquet and the other tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    write_parquet(
        QUERIES[args.query](build_session(args.master), args.folder), args.output
    )


if __name__ == "__main__":
    main()
