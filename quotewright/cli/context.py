"""Shared CLI options and the context that resolves them to input data."""

from argparse import ArgumentParser, Namespace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quotewright.errors import InputError
from quotewright.jobs import snapshot
from quotewright.settings import DEFAULT_KEY_COLUMN, Lookback
from quotewright.sources import jdbc, rfq_csv
from quotewright.sources.erp import Erp
from quotewright.sources.formats import FORMATS
from quotewright.sources.schemas import ERP_TABLES, TABLES
from quotewright.streaming.runner import read_table_stream


def add_source_options(parser: ArgumentParser) -> None:
    """Add options for the table and RFQ sources and the lookback window."""
    group = parser.add_argument_group("input")
    group.add_argument("-d", "--data", help="folder with the tables as NAME.parquet")
    group.add_argument(
        "--snapshot", help="take the ERP tables from the snapshot in this folder"
    )
    group.add_argument(
        "--catalog", help="take the ERP tables from this database of the catalog"
    )
    group.add_argument(
        "-i", "--input", help="RFQ as a CSV file or folder, instead of its table"
    )
    group.add_argument(
        "-c", "--column", default=DEFAULT_KEY_COLUMN, help="the CSV's key column"
    )
    group.add_argument(
        "-y", "--years", type=int, default=Lookback.years, help="years of history"
    )
    group.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="reporting date or time in ISO format (default: now)",
    )


def add_output_option(parser: ArgumentParser) -> None:
    """Add the required output folder option."""
    parser.add_argument(
        "-o", "--output", required=True, help="output folder; created if missing"
    )


def add_format_option(parser: ArgumentParser) -> None:
    """Add the output file format option."""
    parser.add_argument(
        "-f", "--format", choices=FORMATS, default="parquet", help="file format"
    )


class Context:
    """A command's Spark session, parsed options and lazily loaded inputs."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @property
    def output(self) -> str:
        """The output folder."""
        return self.options.output

    @property
    def as_of(self) -> datetime:
        """The reporting timestamp."""
        return self.options.as_of

    @property
    def lookback(self) -> Lookback:
        """The lookback window for historical data."""
        return Lookback(self.as_of, self.options.years)

    @property
    def data_dir(self) -> str:
        """The data folder, required for inputs that have no other source."""
        if self.options.data is None:
            raise InputError("This command needs --data, or --input for an RFQ")
        return self.options.data

    @cached_property
    def erp(self) -> Erp:
        """The ERP tables. Source precedence is snapshot, catalog, database, then data folder."""
        options = self.options
        if options.snapshot:
            source_erp = snapshot.open_snapshot(self.spark, options.snapshot)
        elif options.catalog:
            source_erp = Erp.from_catalog(self.spark, options.catalog)
        else:
            source_erp = (
                Erp.from_database(self.spark)
                if jdbc.is_configured(self.spark)
                else None
            )

        def read_table(table: str) -> DataFrame:
            if table == "rfq" and options.input:
                return rfq_csv.read_rfq_csv(self.spark, options.input, options.column)
            return Erp.from_folder(self.spark, self.data_dir).stored(table)

        if source_erp is None:
            return Erp(self.spark, read_table)
        non_erp_tables = (table for table in TABLES if table not in ERP_TABLES)
        return source_erp.with_readers(
            {table: partial(read_table, table) for table in non_erp_tables}
        )

    @property
    def rfq_files(self) -> DataFrame:
        """The CSV files given by ``--input``, falling back to the data folder's pending files."""
        path = self.options.input
        return rfq_csv.read_csv_files(self.spark, path) if path else self.erp.rfq_files

    def feed(self, table: str) -> DataFrame:
        """Read a table from the data folder as a streaming DataFrame."""
        return read_table_stream(self.spark, self.data_dir, table)
