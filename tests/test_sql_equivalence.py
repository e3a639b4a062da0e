"""Test that each query expressible in SQL matches its DuckDB reference in schema and rows."""

import pytest

from quotewright.cli.catalog import WORKSHEETS
from quotewright.jobs import (
    audit,
    cost_export,
    cost_periods,
    cost_refresh,
    growing_report,
    history_report,
    job_ledger,
    part_extract,
    part_match,
    reports_sql,
    risk_runs,
    snapshot,
    tables_sql,
)
from quotewright.plans import (
    average_cost,
    average_cost_sql,
    bom_explosion,
    bom_sql,
    bom_structure,
    costs,
    costs_sql,
    history,
    history_sql,
    lead_time,
    matching,
    matching_sql,
    prior_quotes,
    prior_quotes_sql,
    profile,
    profile_sql,
    quoting,
    quoting_sql,
    rendering,
    requests,
    requests_sql,
    sales,
    sales_sql,
    workload,
    workload_sql,
)
from quotewright.worksheets import steps_sql
from tests.comparison import assert_matches_sql

CORE_REPORTS = [
    (part_match.part_match_query, matching_sql.PART_MATCH),
    (history.manufacturing_history_query, history_sql.MANUFACTURING_HISTORY),
    (history.sales_history_query, history_sql.SALES_HISTORY),
    (average_cost.average_cost_query, average_cost_sql.AVERAGE_COST),
    (profile.part_summary_query, profile_sql.PART_SUMMARY),
    (rendering.part_summary_text_query, profile_sql.PROFILE_TEXTS),
    (history_report.report_summary_query, reports_sql.REPORT_SUMMARY),
    (bom_explosion.bom_cost_query, bom_sql.BOM_COST),
    (history.jobs_due_query, history_sql.JOBS_DUE),
    (history.sales_releases_query, history_sql.SALES_RELEASES),
    (profile.margin_metrics_query, profile_sql.MARGIN_METRICS),
]
FURTHER_RESULTS = [
    (requests.requested_parts_query, requests_sql.REQUESTED_PARTS),
    (history.builds_by_revision_query, history_sql.BUILDS_BY_REVISION),
    (profile.recent_sales_query, profile_sql.RECENT_SALES),
    (profile.annual_revenue_query, profile_sql.ANNUAL_REVENUE),
    (matching.rfq_line_classification_query, matching_sql.LINE_CLASSES),
    (matching.part_number_suggestions_query, matching_sql.PART_NUMBER_SUGGESTIONS),
    (quoting.quote_totals_query, quoting_sql.QUOTE_TOTALS),
    (quoting.risk_matrix_query, quoting_sql.RISK_MATRIX),
    (quoting.last_prices_query, quoting_sql.LAST_PRICES),
    (prior_quotes.prior_quotes_query, prior_quotes_sql.PRIOR_QUOTES),
    (quoting.quote_conversion_query, quoting_sql.QUOTE_CONVERSION),
    (quoting.stock_coverage_query, quoting_sql.STOCK_COVERAGE),
    (quoting.quantity_price_breaks_query, quoting_sql.QUANTITY_PRICE_BREAKS),
    (sales.customer_part_sales_query, sales_sql.CUSTOMER_PART_SALES),
    (sales.customer_price_spread_query, sales_sql.CUSTOMER_PRICE_SPREAD),
    (sales.realized_margins_query, sales_sql.REALIZED_MARGINS),
    (sales.abc_classes_query, sales_sql.ABC_CLASSES),
    (sales.reorder_intervals_query, sales_sql.REORDER_INTERVALS),
    (sales.built_versus_sold_query, sales_sql.BUILT_VERSUS_SOLD),
    (average_cost.average_cost_trail_query, average_cost_sql.AVERAGE_COST_TRAIL),
    (average_cost.rolling_average_cost_query, average_cost_sql.ROLLING_AVERAGE_COST),
    (costs.cost_trend_query, costs_sql.COST_TREND),
    (costs.cost_anomalies_query, costs_sql.COST_ANOMALIES),
    (costs.standard_cost_variance_query, costs_sql.STANDARD_COST_VARIANCE),
    (costs.cost_breakdown_query, costs_sql.COST_BREAKDOWN),
    (costs.revision_cost_change_query, costs_sql.REVISION_COST_CHANGE),
    (costs.lot_size_cost_curve_query, costs_sql.LOT_SIZE_COST_CURVE),
    (workload.daily_job_load_query, workload_sql.DAILY_JOB_LOAD),
    (bom_explosion.explode_query, bom_sql.EXPLODED_BOM),
    (bom_explosion.gross_requirements_query, bom_sql.GROSS_REQUIREMENTS),
    (bom_explosion.cost_rollup_query, bom_sql.COST_ROLLUP),
    (bom_explosion.rejected_roots_query, bom_sql.REJECTED_ROOTS),
    (lead_time.lead_times_query, bom_sql.LEAD_TIMES),
    (bom_structure.where_used_query, bom_sql.WHERE_USED),
    (bom_structure.cycles_query, bom_sql.CYCLES),
    (bom_structure.low_level_codes_query, bom_sql.LOW_LEVEL_CODES),
    (bom_structure.families_query, bom_sql.FAMILIES),
    (bom_structure.revision_differences_query, bom_sql.REVISION_DIFFERENCES),
    (history_report.history_report_query, reports_sql.REPORT_SUMMARY),
    (history_report.resumed_report_query, reports_sql.REPORT_COVERAGE),
    (growing_report.appended_report_query, reports_sql.REPORT_BATCHES),
    (cost_export.cost_export_query, reports_sql.COST_EXPORT),
    (risk_runs.risk_changes_query, reports_sql.RISK_CHANGES),
    (snapshot.snapshot_query, tables_sql.SNAPSHOT_CONTROL_TOTALS),
    (part_extract.part_extract_query, tables_sql.EXTRACT_CONTROL_TOTALS),
    (audit.audit_query, tables_sql.INTEGRITY_AUDIT),
    (job_ledger.job_ledger_query, tables_sql.MERGED_JOBS),
    (cost_refresh.cost_refresh_query, tables_sql.REFRESHED_AVERAGES),
    (cost_periods.cost_periods_query, tables_sql.STANDARD_COST_PERIODS),
]
# The JSON documents have no SQL reference; test_profile.py compares them field by field.
WORKSHEET_RESULTS = [
    (query, getattr(steps_sql, query.__name__.upper()))
    for name, query in WORKSHEETS.items()
    if name != "documents"
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "sql"), cases, ids=[query.__name__ for query, _ in cases]
    )


@parametrize_queries(CORE_REPORTS)
def test_matches_sql_on_realistic_extract(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries(CORE_REPORTS + FURTHER_RESULTS)
def test_matches_sql_on_partitioned_edge_cases(at_scale, odd_dir, query, sql):
    result = query(at_scale, odd_dir)
    assert assert_matches_sql(result, sql, odd_dir) > 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


@parametrize_queries(WORKSHEET_RESULTS)
def test_worksheets_match_sql(spark, odd_dir, query, sql):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0
