"""The ``tillcast`` CLI: list jobs, run a job, import CSV exports, or run the full study."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillcast.catalog import (
    JOBS,
    Job,
    accepts_option,
    describe_job,
    get_display_sort_keys,
)
from tillcast.plans.ingest import import_restaurants
from tillcast.plans.quality import preview_restaurants
from tillcast.plans.study import run_study
from tillcast.session import build_session, configure_shuffle_partitions
from tillcast.sources.folders import Folder

_JOB_OPTIONS = ("output_dir", "model_dir")
_TRUNCATE_WIDTH = 40


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _job(name: str) -> Job:
    if name not in JOBS:
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}; see 'tillcast jobs'"
        )
    return JOBS[name]


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; leave out under spark-submit",
    )
    common_parser.add_argument(
        "--memory",
        default="8g",
        help="heap of the JVM, unless spark-submit starts it (8g)",
    )
    common_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--log-level",
        default="ERROR",
        metavar="LEVEL",
        help="of Spark's own messages (ERROR)",
    )
    common_parser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="print in this order instead of by rank",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print (20)",
    )

    parser = argparse.ArgumentParser(
        prog="tillcast", description="Revenue analysis and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a data folder"
    )
    run_parser.add_argument("job", type=_job, help="a name from 'tillcast jobs'")
    run_parser.add_argument(
        "input_dir", metavar="data_dir", help="the folder with the Parquet tables"
    )
    run_parser.add_argument(
        "--result", metavar="DIR", help="write the whole result there as Parquet"
    )
    run_parser.add_argument(
        "--output-dir",
        metavar="DIR",
        help="where the job puts its further tables and reports",
    )
    run_parser.add_argument(
        "--model-dir", metavar="DIR", help="where fitted models are kept for later jobs"
    )
    run_parser.set_defaults(action=_run_job)

    import_parser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="load CSV exports as the restaurants table",
    )
    import_parser.add_argument("input_dir", help="a CSV file, or a folder of them")
    import_parser.add_argument(
        "data_dir", help="the data folder to create the table in"
    )
    import_parser.set_defaults(action=_import_exports)

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="run the whole study on CSV exports"
    )
    study_parser.add_argument("input_dir", help="a CSV file, or a folder of them")
    study_parser.add_argument(
        "output_dir", help="a new folder for all tables, reports and models"
    )
    study_parser.set_defaults(action=_run_study)
    return parser


def _get_job_options(arguments: argparse.Namespace) -> dict[str, str]:
    return {name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result_df = arguments.job(spark, arguments.input_dir, **_get_job_options(arguments))
    if not arguments.result:
        return result_df
    result_df.write.parquet(arguments.result)
    return spark.read.parquet(arguments.result)


def _import_exports(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    import_restaurants(spark, arguments.input_dir, arguments.data_dir)
    return preview_restaurants(spark, arguments.data_dir)


def _run_study(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_study(spark, arguments.input_dir, arguments.output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the requested command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        width = max(map(len, JOBS))
        print(
            "\n".join(
                f"{name:{width}}  {describe_job(job)}" for name, job in JOBS.items()
            )
        )
        return
    if arguments.command == "run":
        for option in _get_job_options(arguments):
            if not accepts_option(arguments.job, option):
                parser.error(
                    f"{arguments.job.__name__} takes no --{option.replace('_', '-')}"
                )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark_conf = {"spark.driver.memory": arguments.memory, **dict(arguments.conf)}
    spark = build_session(f"tillcast {arguments.command}", arguments.master, spark_conf)
    spark.sparkContext.setLogLevel(arguments.log_level)
    configure_shuffle_partitions(spark, Folder(spark, arguments.input_dir).size())

    result_df = arguments.action(spark, arguments)
    sort_keys = arguments.order_by or get_display_sort_keys(result_df)
    display_df = (
        result_df.orderBy(*map(asc_nulls_last, sort_keys)) if sort_keys else result_df
    )
    display_df.show(arguments.show, truncate=_TRUNCATE_WIDTH)
