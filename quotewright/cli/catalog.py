"""Registry of the analyses, stored tables, streams and models that the CLI can run by name."""

import inspect
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright.cli.context import Context
from quotewright.functions.dates import years_before
from quotewright.jobs import (
    cost_escalation,
    cost_periods,
    cost_refresh,
    job_ledger,
    risk_runs,
    sales_sketches,
)
from quotewright.models import (
    cost_clusters,
    cost_forecast,
    description_cost,
    job_patterns,
    quote_win,
    unit_cost,
)
from quotewright.plans import (
    average_cost,
    bom_explosion,
    bom_structure,
    costs,
    history,
    lead_time,
    matching,
    prior_quotes,
    profile,
    quoting,
    rendering,
    requests,
    sales,
    workload,
)
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset
from quotewright.streaming import (
    cost_alerts,
    live_averages,
    open_jobs,
    order_links,
    release_revenue,
    rfq_demand,
    rfq_intake,
    rfq_pricing,
)
from quotewright.worksheets import (
    item_steps,
    job_steps,
    output_steps,
    profile_steps,
    sales_steps,
)

ANALYSES: dict[str, Callable[[Context], DataFrame]] = {
    "requested-parts": lambda c: requests.requested_parts(c.erp.stored("rfq")),
    "line-classes": lambda c: matching.classify_rfq_lines(c.erp, c.lookback),
    "part-suggestions": lambda c: matching.suggest_part_numbers(c.erp),
    "similar-parts": lambda c: matching.similar_parts(c.erp),
    "jobs-due": lambda c: history.jobs_due(c.erp, c.as_of),
    "sales-releases": lambda c: history.sales_releases(c.erp),
    "builds-by-revision": lambda c: history.builds_by_revision(
        c.erp, lookback=c.lookback
    ),
    "recent-sales": lambda c: profile.recent_sales(c.erp, lookback=c.lookback),
    "annual-revenue": lambda c: profile.annual_revenue(c.erp, lookback=c.lookback),
    "margins": lambda c: profile.margin_metrics(c.erp, c.lookback),
    "profile-texts": lambda c: rendering.render_profile_texts(
        profile.part_profiles(c.erp, c.lookback), c.lookback
    ),
    "quote-totals": lambda c: quoting.quote_totals(c.erp, c.lookback),
    "risk-matrix": lambda c: quoting.risk_matrix(
        profile.part_profiles(c.erp, c.lookback)
    ),
    "risk-changes": lambda c: risk_runs.yearly_risk_changes(
        c.erp, c.output, c.lookback
    ),
    "last-prices": lambda c: quoting.last_prices(c.erp),
    "prior-quotes": lambda c: prior_quotes.prior_quotes(c.erp),
    "quote-conversion": lambda c: quoting.quote_conversion(c.erp),
    "stock-coverage": lambda c: quoting.stock_coverage(c.erp),
    "price-breaks": lambda c: quoting.quantity_price_breaks(c.erp, lookback=c.lookback),
    "customer-sales": lambda c: sales.customer_part_sales(c.erp, lookback=c.lookback),
    "price-spread": lambda c: sales.customer_price_spread(c.erp),
    "realized-margins": lambda c: sales.realized_margins(c.erp),
    "abc-classes": lambda c: sales.abc_classes(c.erp, c.lookback),
    "reorder-intervals": lambda c: sales.reorder_intervals(c.erp, c.as_of),
    "built-versus-sold": lambda c: sales.built_versus_sold(c.erp, c.lookback),
    "distinct-counts": lambda c: sales_sketches.sketch_and_count(c.erp, c.output),
    "cost-trail": lambda c: average_cost.average_cost_trail(c.erp, c.lookback),
    "rolling-cost": lambda c: average_cost.rolling_average_cost(c.erp),
    "cost-trend": lambda c: costs.cost_trend(c.erp),
    "escalated-costs": lambda c: cost_escalation.write_escalation(
        c.erp, c.output, c.as_of
    ),
    "cost-anomalies": lambda c: costs.cost_anomalies(c.erp, c.lookback),
    "cost-quantiles": lambda c: costs.unit_cost_quantiles(c.erp),
    "cost-variance": lambda c: costs.standard_cost_variance(c.erp),
    "cost-breakdown": lambda c: costs.cost_breakdown(c.erp, c.lookback),
    "revision-costs": lambda c: costs.revision_cost_change(c.erp),
    "lot-size-curves": lambda c: costs.lot_size_cost_curve(c.erp, c.lookback),
    "daily-load": lambda c: workload.daily_job_load(c.erp, c.as_of),
    "most-built": lambda c: workload.most_built_parts(c.erp),
    "cost-rollup": lambda c: bom_explosion.cost_rollup(c.erp),
    "rejected-roots": lambda c: bom_explosion.rejected_roots(c.erp),
    "lead-times": lambda c: lead_time.lead_times(c.erp, c.lookback),
    "where-used": lambda c: bom_structure.where_used(c.erp),
    "bom-cycles": lambda c: bom_structure.find_cycles(c.erp),
    "low-level-codes": lambda c: bom_structure.low_level_codes(c.erp),
    "families": lambda c: bom_structure.find_part_families(c.erp),
    "bom-changes": lambda c: bom_structure.revision_differences(c.erp),
}

WORKSHEETS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.replace("_", "-"): function
    for module in (item_steps, job_steps, sales_steps, profile_steps, output_steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _merge_jobs(context: Context) -> None:
    ledger = job_ledger.JobLedger(context.spark, context.output)
    ledger.initialize(context.erp)
    ledger.merge(context.erp.stored("job_changes"))


def _refresh_averages(context: Context) -> None:
    table = cost_refresh.AverageCostTable(context.erp, context.output)
    table.initialize(context.lookback)
    changed_df = table.refresh(context.erp.job_changes).filter("change <> 'SAME'")
    write_dataset(changed_df, join_path(context.output, "last_refresh"))


def _merge_cost_periods(context: Context) -> None:
    store = cost_periods.open_history(context.spark, context.output)
    cost_periods.merge_entries(store, context.erp.item_changes)


STORED_TABLES: dict[str, Callable[[Context], None]] = {
    "jobs": _merge_jobs,
    "average-costs": _refresh_averages,
    "cost-periods": _merge_cost_periods,
}


def _start_intake(context: Context, every: str | None) -> StreamingQuery:
    common_args = (context.output, context.options.column, every)
    if context.options.input:
        return rfq_intake.watch_csv_folder(
            context.spark, context.options.input, *common_args
        )
    return rfq_intake.start_intake(context.feed("rfq_files"), *common_args)


STREAMS: dict[str, Callable[[Context, str | None], StreamingQuery]] = {
    "rfq-intake": _start_intake,
    "rfq-pricing": lambda c, every: rfq_pricing.start_pricing(
        c.feed("rfq"), c.erp, c.output, c.lookback, interval=every
    ),
    "rfq-demand": lambda c, every: rfq_demand.start_demand(
        c.feed("rfq"), c.output, interval=every
    ),
    "open-jobs": lambda c, every: open_jobs.start_open_jobs(
        c.feed("job_changes"), c.erp, c.output, interval=every
    ),
    "average-costs": lambda c, every: live_averages.start_averages(
        c.feed("jomast"), c.erp, c.output, c.lookback, interval=every
    ),
    "cost-alerts": lambda c, every: cost_alerts.start_cost_alerts(
        c.feed("job_changes"), c.erp, c.output, interval=every
    ),
    "release-revenue": lambda c, every: release_revenue.start_release_revenue(
        c.feed("sorels"), c.erp, c.output, c.lookback, interval=every
    ),
    "order-links": lambda c, every: order_links.start_order_links(
        c.feed("rfq"), c.feed("somast"), c.erp, c.output, interval=every
    ),
}

_QUARTER = timedelta(days=92)

MODELS: dict[str, Callable[[Context], DataFrame]] = {
    "unit-cost": lambda c: unit_cost.train(c.erp, c.output, years_before(c.as_of, 1)),
    "description-cost": lambda c: description_cost.train(c.erp, c.output),
    "cost-forecast": lambda c: cost_forecast.train(
        c.erp, c.output, first_quarter=c.as_of
    ),
    "quote-win": lambda c: quote_win.train(
        c.erp, c.output, c.as_of - 3 * _QUARTER, c.as_of - 2 * _QUARTER, c.as_of
    ),
    "cost-clusters": lambda c: cost_clusters.train(c.erp, c.output),
    "job-patterns": lambda c: job_patterns.train(c.erp, c.output),
}
