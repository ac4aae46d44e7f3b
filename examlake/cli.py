"""CLI for the jobs: ``python -m examlake`` or ``spark-submit examlake/__main__.py``."""

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, xxhash64

from examlake.plans.feed.capture import start_file_capture
from examlake.plans.feed.messages import TRACKED_TERMS
from examlake.plans.passengers import lists
from examlake.plans.school.publish import publish_school_exam
from examlake.plans.university import publish as university
from examlake.plans.university.addresses import publish_addresses
from examlake.plans.university.cohort import narrow_features, wide_features
from examlake.session import build_session
from examlake.sources.delimited import FileSet
from examlake.sources.lake import write_zone
from examlake.sources.landing import download
from examlake.sources.warehouse import (
    SETTINGS_PREFIX,
    Database,
    get_configured_database,
)


def _get_database(spark: SparkSession) -> Database:
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the warehouse's JDBC address.")
    return database


def _run_school_exam(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = publish_school_exam(
        spark, args.pattern, args.lake, _get_database(spark), args.run_id
    )
    write_zone(counts, f"{args.lake}/reconciliation")


def _run_cohort(spark: SparkSession, args: argparse.Namespace) -> None:
    files = spark.read.format("binaryFile").load(args.archives)
    archives = files.select(xxhash64("path").alias("archive_id"), "path")
    build_features = narrow_features if args.narrow else wide_features
    university.publish_cohort(
        archives,
        args.output,
        _get_database(spark),
        build_features,
        args.run_id,
        args.table,
    )


def _read_source_urls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.text(args.addresses)
        .select(trim("value").alias("source_url"))
        .where("source_url <> ''")
    )


def _run_download(spark: SparkSession, args: argparse.Namespace) -> None:
    write_zone(download(_read_source_urls(spark, args), args.landing), args.report)


def _run_cohort_from_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = publish_addresses(
        _read_source_urls(spark, args),
        args.output,
        _get_database(spark),
        args.run_id,
        args.table,
    )
    write_zone(outcomes, f"{args.output}/outcomes")


def _run_passengers(spark: SparkSession, args: argparse.Namespace) -> None:
    files = FileSet(spark, args.lists, lists.LIST_DIALECT)
    if args.sex:
        lists.report_mean_age_by_sex(files, args.sex)
    else:
        lists.report_mean_ages_with_total(files)
    if args.json:
        lists.export_json(files, args.json)


def _run_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    terms = args.term or TRACKED_TERMS
    start_file_capture(
        spark, args.source, args.output, terms, args.every, args.max_bytes
    ).awaitTermination()


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, function_name = args.job.rpartition(".")
    result = getattr(
        importlib.import_module(f"examlake.plans.{module_name}"), function_name
    )(spark, args.data)
    if args.output:
        write_zone(result, args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="examlake", description="Exam microdata jobs on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    run_id_help = "the id of a stopped run to resume, or a name for a new one"
    school_parser = add_command(
        "school-exam",
        _run_school_exam,
        "stage, curate and load the school exam files",
        pattern="glob of the delivered files",
        lake="folder of the zones",
    )
    school_parser.add_argument("--run-id", help=run_id_help)

    cohort_parser = add_command(
        "cohort",
        _run_cohort,
        "turn university exam archives into features, as CSV and in the warehouse",
        archives="folder or glob of the zip files",
        output="folder of the CSV and of the runs' working files",
    )
    cohort_parser.add_argument(
        "--narrow", action="store_true", help="only the six model-ready columns"
    )
    cohort_parser.add_argument(
        "--table", default=university.TABLE, help="the table to append to"
    )
    cohort_parser.add_argument("--run-id", help=run_id_help)

    cohort_urls_parser = add_command(
        "cohort-from-addresses",
        _run_cohort_from_urls,
        "download the archives and publish their features, each row with its address",
        addresses="text files with one address per line",
        output="folder of the CSV, of each address's outcome and of the runs' working files",
    )
    cohort_urls_parser.add_argument(
        "--table", default=university.TABLE, help="the table to append to"
    )
    cohort_urls_parser.add_argument("--run-id", help=run_id_help)

    add_command(
        "download",
        _run_download,
        "fetch a list of addresses",
        addresses="text files with one address per line",
        landing="folder for the fetched files",
        report="folder for the table of outcomes",
    )

    passengers_parser = add_command(
        "passengers",
        _run_passengers,
        "log mean ages",
        lists="folder or glob of the CSV lists",
    )
    passengers_parser.add_argument(
        "--sex", action="append", help="report only this segment; repeatable"
    )
    passengers_parser.add_argument(
        "--json", help="also export the lists to this folder as JSON lines"
    )

    capture_parser = add_command(
        "capture",
        _run_capture,
        "capture the posts that mention a term",
        source="folder in which files of JSON lines land",
        output="folder of the capture, the quarantine and the saved progress",
    )
    capture_parser.add_argument(
        "--term", action="append", help="a term to track; repeatable"
    )
    capture_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    capture_parser.add_argument(
        "--max-bytes", type=int, help="the most input to take in one batch"
    )

    table_job_parser = add_command(
        "run",
        _run_table_job,
        "run any job on a folder of Parquet tables",
        job="module and function, such as school.reports.top_schools_by_state",
        data="folder of the input tables",
    )
    table_job_parser.add_argument(
        "--output", help="write the result here instead of showing its start"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("examlake").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.action(spark or build_session(settings=settings), args)
