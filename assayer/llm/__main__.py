"""Run one of the ready-made text queries and store its result as Parquet."""

import argparse

from assayer.llm import queries
from assayer.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.fingerprints,
    queries.near_duplicates,
    queries.source_mix,
    queries.similar_groups,
    queries.token_counts,
    queries.personal_data,
    queries.related_documents,
    queries.packed_pieces,
    queries.quality_scores,
    queries.repeated_passages,
)


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m assayer.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not that of the environment")
    parser.add_argument("query", choices=by_name)
    parser.add_argument("data_dir", help="the folder with documents, labels and pages")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    by_name[args.query](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
