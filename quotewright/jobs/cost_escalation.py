"""Estimate shop-wide cost escalation and adjust historical job costs to the current level.

Comparing average costs between quarters would mostly reflect changes in the part mix. Instead,
each job's log unit cost is fitted by least squares with part and quarter fixed effects, so only
parts built in multiple quarters contribute to the differences between quarters.

A part's effect is its mean residual after subtracting the quarter effects, so it can be eliminated
from the normal equations up front. This leaves one equation per quarter, regardless of the number
of jobs and parts. Spark aggregates the coefficients, and only those are collected to the driver.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.dates import timestamp_ntz_literal, quarter_index
from quotewright.operators.joins import semi_join
from quotewright.plans import facts
from quotewright.plans.requests import resolve_part_keys
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.scratch import materialize, scratch_path


@dataclass(frozen=True)
class Escalation:
    """Escalation factors for each quarter with jobs, and each part's escalated latest cost."""

    quarters: DataFrame
    """One row per ``quarter_start``, with its ``jobs`` count and ``escalation`` factor."""
    parts: DataFrame
    """Each part's latest job, with its ``last_cost``, ``escalation`` and ``current_cost``."""


def compute_escalation(
    erp: Erp, parts: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF
) -> Escalation:
    """Fit quarterly escalation factors and apply them to each part's latest cost.

    The fit uses all closed jobs released before ``as_of`` with a positive unit cost. The base
    quarter contains the last instant before ``as_of``. A quarter's escalation is null unless it is
    connected to the base quarter, directly or transitively, through shared parts.
    """
    jobs = facts.get_costed_jobs(erp).filter(
        F.col("released_at") < timestamp_ntz_literal(as_of)
    )
    histories = materialize(_aggregate_part_histories(jobs.filter("unit_cost > 0")))
    equations = _build_quarter_equations(histories).collect()
    base_ts = as_of - timedelta(microseconds=1)
    effects = _solve_quarter_effects(
        equations, base=base_ts.year * 4 + (base_ts.month + 2) // 3
    )
    factor_rows = [
        (row.own, row.jobs, math.exp(-effects[row.own]) if row.own in effects else None)
        for row in equations
        if row.own == row.other
    ]
    # One row per calendar quarter.
    factors = literal_dataframe(
        erp.spark, factor_rows, "quarter int, jobs bigint, escalation double"
    )
    latest = semi_join(histories, resolve_part_keys(erp, parts)).select(
        "part_number", "newest.*"
    )
    joined = latest.join(
        F.broadcast(factors), quarter_index("last_built") == F.col("quarter")
    )
    start_expr = (
        "make_date((quarter - 1) div 4, (quarter - 1) % 4 * 3 + 1, 1) AS quarter_start"
    )
    return Escalation(
        factors.selectExpr(start_expr, "jobs", "escalation"),
        joined.selectExpr(
            *latest.columns, "escalation", "last_cost * escalation AS current_cost"
        ),
    )


def write_escalation(
    erp: Erp, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write quarterly factors to ``<folder>/quarters`` and return the requested parts' costs."""
    escalation = compute_escalation(erp.require("rfq", *facts.JOB_TABLES), as_of=as_of)
    write_dataset(escalation.quarters, join_path(folder, "quarters"))
    return escalation.parts


def escalated_costs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escalated latest unit cost of each requested part in ``data_dir``."""
    return write_escalation(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "escalation")
    )


def _aggregate_part_histories(jobs: DataFrame) -> DataFrame:
    """Aggregate jobs to one row per part, with a ``quarters`` entry per quarter it was built in."""
    job_expr = "struct(released_at AS last_built, job_no AS job_number, unit_cost AS last_cost)"
    return (
        jobs.groupBy("part_number", quarter_index("released_at").alias("quarter"))
        .agg(
            *exprs(
                "count(*) AS jobs",
                "sum(ln(unit_cost)) AS total",
                f"max({job_expr}) AS newest",
            )
        )
        .groupBy("part_number")
        .agg(
            *exprs(
                "collect_list(struct(quarter, jobs, total)) AS quarters",
                "sum(jobs) AS all_jobs",
                "sum(total) / sum(jobs) AS mean",
                "max(newest) AS newest",
            )
        )
        .withColumn(
            "newest", F.expr("(newest.job_number, newest.last_built, newest.last_cost)")
        )
    )


def _build_quarter_equations(histories: DataFrame) -> DataFrame:
    """Build the normal equations, with one ``weight`` per (``own``, ``other``) quarter pair.

    Diagonal entries also provide the right-hand side (``excess``) and the job count (``jobs``).
    """
    return (
        histories.selectExpr("quarters", "all_jobs", "mean", "explode(quarters) AS a")
        .selectExpr("a", "all_jobs", "mean", "explode(quarters) AS b")
        .groupBy(*exprs("a.quarter AS own", "b.quarter AS other"))
        .agg(
            *exprs(
                "sum(a.jobs * (int(a.quarter = b.quarter) - b.jobs / all_jobs)) AS weight",
                "sum(a.total - a.jobs * mean) AS excess",
                "sum(a.jobs) AS jobs",
            )
        )
    )


def _solve_quarter_effects(equations: list[Row], base: int) -> dict[int, float]:
    """Solve for the effects of the quarters connected to ``base``, whose effect is fixed at 0."""
    by_quarter: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in equations:
        by_quarter[row.own][row.other] = row
    connected, frontier = set(), {base}
    while frontier:
        connected |= frontier
        frontier = {
            other for quarter in frontier for other in by_quarter[quarter]
        } - connected
    unknowns = sorted(connected - {base})
    weights = np.zeros((len(unknowns), len(unknowns)))
    for i, quarter in enumerate(unknowns):
        row = by_quarter[quarter]
        weights[i] = [row[other].weight if other in row else 0 for other in unknowns]
    effects = np.linalg.solve(
        weights, [by_quarter[quarter][quarter].excess for quarter in unknowns]
    )
    return {base: 0.0, **dict(zip(unknowns, effects.tolist(), strict=True))}
