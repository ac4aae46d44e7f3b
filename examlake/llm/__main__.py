"""CLI for the corpus jobs: ``python -m examlake.llm JOB TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from examlake.llm import jobs
from examlake.session import build_session
from examlake.sources.lake import write_zone

JOBS = {
    "exact-copies": jobs.exact_copies,
    "near-copies": jobs.near_copies,
    "quality": jobs.quality_scores,
    "languages": jobs.document_languages,
    "licenses": jobs.license_report,
    "page-texts": jobs.page_texts,
    "mix": jobs.source_mix,
    "pack": jobs.packed_pieces,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="examlake.llm", description="Training-corpus jobs on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="folder for the result, as Parquet")
    args = parser.parse_args(argv)
    write_zone(JOBS[args.job](spark or build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
