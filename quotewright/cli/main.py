"""CLI argument parsing, command dispatch and exit status handling."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import SparkSession

from quotewright.cli import catalog, commands
from quotewright.cli.context import (
    Context,
    add_format_option,
    add_output_option,
    add_source_options,
)
from quotewright.errors import QuotewrightError
from quotewright.plans.bom_explosion import COST_LOOKBACK_DAYS
from quotewright.session import build_session

logger = logging.getLogger("quotewright")

AddOptions = Callable[[ArgumentParser], object]


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="quotewright", description="Part history and quote analytics."
    )
    parser.add_argument(
        "--log-level", default="info", choices=("debug", "info", "warning", "error")
    )
    parser.add_argument(
        "--log-file", help="write the log to this file instead of the terminal"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    job_options = (add_source_options, add_output_option)
    table_options = (add_format_option, _add_where_option)
    for name, handler, *option_adders in (
        ("match", commands.match, *job_options),
        ("match-files", commands.match_files, *job_options),
        (
            "report",
            commands.report,
            *job_options,
            add_format_option,
            _add_afresh_option,
        ),
        ("append-report", commands.append_report, *job_options, _add_batch_option),
        ("profiles", commands.profiles, *job_options, add_format_option),
        ("margin-profiles", commands.margin_profiles, *job_options),
        ("lookup", commands.lookup, add_source_options, _add_lookup_options),
        ("bom", commands.bom, *job_options, add_format_option, _add_bom_options),
        ("export-costs", commands.export_costs, *job_options),
        ("ingest", commands.ingest, *job_options),
        ("snapshot", commands.take_snapshot, *job_options),
        ("extract", commands.extract, *job_options, _add_optional_parts_argument),
        ("job-changes", commands.job_changes, *job_options, _add_extract_label_options),
        ("bucket", commands.bucket, add_source_options, _add_bucket_options),
        ("audit", commands.run_audit, *job_options),
        (
            "analyze",
            commands.analyze,
            _make_name_argument(catalog.ANALYSES),
            *job_options,
            *table_options,
        ),
        (
            "worksheet",
            commands.worksheet,
            _make_name_argument(catalog.WORKSHEETS),
            _add_folder_options,
            *table_options,
        ),
        (
            "update",
            commands.update,
            _make_name_argument(catalog.STORED_TABLES),
            *job_options,
        ),
        (
            "stream",
            commands.stream,
            _make_name_argument(catalog.STREAMS),
            *job_options,
            _add_interval_option,
        ),
        (
            "export-table",
            commands.export_table,
            _add_stored_table_arguments,
            add_output_option,
            *table_options,
        ),
        ("list-unused", commands.list_unused, _add_retention_options),
        (
            "train",
            commands.train,
            _make_name_argument(catalog.MODELS),
            *job_options,
            add_format_option,
        ),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status: 0 for success, 1 for failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logger.setLevel(options.log_level.upper())
    try:
        spark = spark or build_session(
            f"quotewright {options.command}", dict(options.conf)
        )
        options.run(Context(spark, options))
    except QuotewrightError as error:
        logger.error("%s failed: %s", options.command, error)
        return 1
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    logger.info("%s finished", options.command)
    return 0


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _make_name_argument(names: Iterable[str]) -> AddOptions:
    choices = sorted(names)
    return lambda parser: parser.add_argument(
        "name", choices=choices, metavar="NAME", help=f"one of: {', '.join(choices)}"
    )


def _add_where_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--where", metavar="SQL", help="condition on the result's columns"
    )


def _add_afresh_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--afresh", action="store_true", help="replace the folder's earlier report"
    )


def _add_optional_parts_argument(parser: ArgumentParser) -> None:
    parser.add_argument("parts", nargs="*", metavar="PART", help="instead of the RFQ")


def _add_batch_option(parser: ArgumentParser) -> None:
    parser.add_argument("--batch", type=int, required=True, help="number of this batch")


def _add_lookup_options(parser: ArgumentParser) -> None:
    parser.add_argument("parts", nargs="+", metavar="PART")
    parser.add_argument(
        "--json", action="store_true", help="print JSON instead of text"
    )
    parser.add_argument(
        "--with-rfq", action="store_true", help="use the data folder's RFQ table"
    )
    parser.add_argument(
        "-o", "--output", help="also keep the JSON documents in this folder"
    )


def _add_bom_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=("cost", "gross", "net"))
    parser.add_argument(
        "--root",
        nargs=2,
        action="append",
        metavar=("PART", "REV"),
        help="instead of the RFQ",
    )
    parser.add_argument(
        "--days", type=int, default=COST_LOOKBACK_DAYS, help="days of job costs"
    )


def _add_bucket_options(parser: ArgumentParser) -> None:
    parser.add_argument("database", help="name of the database to create")
    parser.add_argument(
        "--buckets", type=int, required=True, help="files per large table"
    )


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("-d", "--data", required=True, help="folder with the tables")
    add_output_option(parser)


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument("--every", metavar="INTERVAL", help='for example "1 minute"')


def _add_stored_table_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("store", help="output folder of the job or stream")
    parser.add_argument("table", help="name of one of its tables")


def _add_extract_label_options(parser: ArgumentParser) -> None:
    parser.add_argument("label", help="name of this extract, such as its date")
    parser.add_argument(
        "--since", metavar="LABEL", help="an extract in the same output folder"
    )


def _add_retention_options(parser: ArgumentParser) -> None:
    parser.add_argument("store", help="output folder of the job or stream")
    parser.add_argument(
        "--keep", type=int, default=10, help="how many versions stay readable"
    )
