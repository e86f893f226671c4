"""Run one corpus report: `python -m duecast.llm REPORT CORPUS_DIR RESULT_DIR`."""

import argparse
from collections.abc import Sequence

from duecast.llm import queries
from duecast.session import get_session

REPORTS = (
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.language_model_scores,
    queries.licence_scan,
    queries.repeated_lines,
    queries.source_mix,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.exact_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="duecast.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "corpus_dir", help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "result_dir", help="a new folder for the report, as Parquet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(get_session(), args.corpus_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
