"""Subcommand handlers. The first line of each docstring is used as the command's help text."""

import logging

from pyspark.sql import DataFrame

from quotewright.cli import catalog
from quotewright.cli.context import Context
from quotewright.errors import InputError
from quotewright.jobs import (
    audit,
    bom_report,
    cost_export,
    growing_report,
    history_report,
    job_extracts,
    part_extract,
    part_match,
    profile_export,
    rfq_ingest,
    snapshot,
)
from quotewright.plans import average_cost, bom_explosion, profile, rendering, requests
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.scratch import materialize
from quotewright.sources.store import Store

logger = logging.getLogger(__name__)


def match(context: Context) -> None:
    """Match an RFQ against the item master and write the matches as CSV."""
    part_match.write_part_match(context.erp, context.output)


def match_files(context: Context) -> None:
    """Match each RFQ file in a batch separately and list the rejected files."""
    files_df = context.rfq_files
    part_match.write_file_matches(
        context.erp, files_df, context.output, context.options.column
    )


def report(context: Context) -> None:
    """Write the history report for an RFQ, or resume an interrupted run."""
    target = history_report.HistoryReport(context.spark, context.output)
    if context.options.afresh:
        target.withdraw()
    target.write(context.erp, context.lookback, context.options.format)


def append_report(context: Context) -> None:
    """Append the new parts in an RFQ batch to a stored history report."""
    store = growing_report.open_report(context.spark, context.output)
    erp = context.erp
    growing_report.append_batch(
        store, erp, erp.rfq, context.options.batch, context.lookback
    )


def profiles(context: Context) -> None:
    """Profile every part on an RFQ, writing a flat summary and one JSON document per part."""
    profiles_df = materialize(profile.part_profiles(context.erp, context.lookback))
    _write(context, "summary", profile.part_summary(profiles_df))
    profile_export.write_documents(profiles_df, context.output)


def margin_profiles(context: Context) -> None:
    """Write one JSON document per part on an RFQ, with its profile and margin amounts."""
    profiles_df = profile.margin_profiles(context.erp, context.lookback)
    profile_export.write_documents(profiles_df, context.output)


def lookup(context: Context) -> None:
    """Print the profiles of the given parts as text or JSON."""
    options = context.options
    rfq_df = context.erp.rfq if options.input or options.with_rfq else None
    profiles_df = profile.look_up_profiles(
        context.erp, options.parts, rfq_df, context.lookback
    )
    if options.output:
        profiles_df = materialize(profiles_df)
        profile_export.write_documents(profiles_df, options.output)
    if options.json:
        rendered_df = rendering.render_profile_json(profiles_df)
    else:
        rendered_df = rendering.render_profile_texts(profiles_df, context.lookback)
    # Safe to collect: there is only one row per part given on the command line.
    for *_, text in sorted(rendered_df.collect()):
        print(text)


def bom(context: Context) -> None:
    """Explode assemblies into component costs, gross requirements or net requirements."""
    options = context.options
    roots_df = None
    sort_columns = ()
    if options.root:
        roots_df = literal_dataframe(
            context.spark, options.root, "part_number string, revision string"
        )
    if options.kind == "cost":
        explosion = bom_explosion.bom_cost(
            context.erp, roots_df, context.as_of, options.days
        )
        sort_columns = bom_report.BOM_COST_ORDER
    elif options.kind == "gross":
        explosion = bom_explosion.gross_requirements(context.erp, roots_df)
    elif roots_df is None:
        explosion = bom_explosion.net_requirements(context.erp)
    else:
        raise InputError(
            "Net requirements take their quantities from an RFQ, not from --root"
        )
    bom_report.write_explosion(explosion, context.output, sort_columns, options.format)


def export_costs(context: Context) -> None:
    """Export the cost analysis of an RFQ's parts as CSV, JSON and XML."""
    analysis_df = average_cost.average_cost(context.erp, lookback=context.lookback)
    cost_export.export_to_formats(analysis_df, context.output)


def ingest(context: Context) -> None:
    """Ingest new RFQ files into a table of RFQ lines, quarantining invalid files."""
    store = rfq_ingest.open_ingest_store(context.spark, context.output)
    options = context.options
    if options.input:
        file_count = rfq_ingest.ingest_folder(store, options.input, options.column)
    else:
        file_count = rfq_ingest.ingest_files(
            store, context.erp.rfq_files, options.column
        )
    logger.info("Took in %d new files", file_count)


def take_snapshot(context: Context) -> None:
    """Copy the ERP tables into a cleaned snapshot and show its control totals."""
    snapshot.load_snapshot(context.erp, context.output).show(truncate=False)


def extract(context: Context) -> None:
    """Extract the ERP rows for the given parts, or an RFQ's parts, into a separate data folder."""
    part_numbers = context.options.parts
    part_keys = (
        requests.part_keys_from_numbers(context.spark, part_numbers)
        if part_numbers
        else None
    )
    part_keys = requests.resolve_part_keys(context.erp, part_keys)
    part_extract.write_extract(context.erp, part_keys, context.output).show(
        truncate=False
    )


def job_changes(context: Context) -> None:
    """Store an extract of all jobs and, with --since, list the changes since an earlier extract."""
    options = context.options
    jobs_df = job_extracts.build_job_extract(context.erp)
    job_extracts.store_extract(jobs_df, context.output, options.label)
    if options.since:
        job_extracts.write_changes(
            context.spark, context.output, options.since, options.label
        )


def bucket(context: Context) -> None:
    """Copy the ERP tables into a new catalog database, bucketed to avoid shuffles in joins."""
    snapshot.create_bucketed_tables(
        context.erp, context.options.database, context.options.buckets
    )


def run_audit(context: Context) -> None:
    """List the ERP rows that violate referential integrity and show the counts per check."""
    audit.audit(context.erp, context.output).show(truncate=False)


def analyze(context: Context) -> None:
    """Run one analysis and write its result."""
    name = context.options.name
    _write(context, name, catalog.ANALYSES[name](context), context.options.where)


def worksheet(context: Context) -> None:
    """Write one intermediate report table using the default rules."""
    name = context.options.name
    df = catalog.WORKSHEETS[name](context.spark, context.data_dir)
    _write(context, name, df, context.options.where)


def update(context: Context) -> None:
    """Merge a change feed into a stored table, creating the table on the first run."""
    catalog.STORED_TABLES[context.options.name](context)


def stream(context: Context) -> None:
    """Run a stream until all available data is processed, or indefinitely with --every."""
    catalog.STREAMS[context.options.name](
        context, context.options.every
    ).awaitTermination()


def export_table(context: Context) -> None:
    """Export the current state of a table maintained by an incremental job or a stream."""
    name = context.options.table
    store = Store(context.spark, context.options.store)
    if name not in store.tables:
        raise InputError(
            f"{store.path} has no table {name}; it has: {', '.join(store.tables)}"
        )
    _write(context, name, store.read(name), context.options.where)


def list_unused(context: Context) -> None:
    """Print the paths in a stored table's folder that its latest versions no longer reference."""
    store = Store(context.spark, context.options.store)
    versions_to_keep = context.options.keep
    if versions_to_keep < 1:
        raise InputError("--keep must be at least 1")
    for path in store.old_versions(versions_to_keep) + store.unused_folders(
        versions_to_keep
    ):
        print(path)


def train(context: Context) -> None:
    """Fit and save a model, and write the scored rows."""
    _write(context, "scores", catalog.MODELS[context.options.name](context))


def _write(
    context: Context, name: str, df: DataFrame, condition: str | None = None
) -> None:
    filtered_df = df if condition is None else df.filter(condition)
    write_dataset(filtered_df, join_path(context.output, name), context.options.format)
