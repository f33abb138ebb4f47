"""Run one corpus query over a folder of tables and save its result."""

import argparse

from pillarwatch.llm import queries
from pillarwatch.settings import build_session

QUERIES = (
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.quality_classifier,
    queries.benchmark_decontamination,
    queries.embedding_near_dedup,
    queries.line_dedup,
    queries.personal_data,
    queries.ngram_jaccard_join,
    queries.html_extraction,
    queries.retrieval_packing,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m pillarwatch.llm", description=__doc__
    )
    parser.add_argument("--tables", default=".", help="folder of the input tables")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
