"""Run a corpus operator on a folder of tables and write the result as Parquet."""

import argparse
import inspect
import json
from collections.abc import Sequence

from bedpulse.llm import queries
from bedpulse.session import build_session
from bedpulse.sinks.parquet import write_parquet

COMMANDS = {
    "score-quality": queries.quality_scores,
    "identify-languages": queries.document_languages,
    "scan-licenses": queries.license_findings,
    "extract-pages": queries.page_texts,
    "find-exact-copies": queries.exact_copy_owners,
    "find-near-copies": queries.near_copy_components,
    "remove-repeats": queries.texts_without_repeats,
    "find-benchmark-items": queries.benchmark_contamination,
    "score-likelihood": queries.text_likelihoods,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the number of rows written as a single line of JSON."""
    parser = argparse.ArgumentParser("python -m bedpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("target", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"bedpulse.llm {args.command}")
    result_df = COMMANDS[args.command](spark, args.data_dir)
    print(json.dumps(write_parquet(result_df, args.target)))


if __name__ == "__main__":
    main()
