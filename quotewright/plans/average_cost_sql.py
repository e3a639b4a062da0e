"""DuckDB SQL equivalents of the ``average_cost`` queries."""

from quotewright.plans.facts_sql import (
    COSTED_JOBS,
    FIVE_YEARS_AGO,
    ITEMS,
    JOBS,
    REQUESTED,
    divide_sql,
)


def audit_trail_sql(jobs_sql: str = JOBS, after: str = FIVE_YEARS_AGO) -> str:
    """Build SQL for each part's ten latest eligible jobs, ranked by recency and by cost."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY part_number ORDER BY unit_cost NULLS FIRST, fjobno)::INT AS cost_rank
        FROM (
            SELECT fjobno, part_number, revision, fact_rel,
                {divide_sql("total", "fquantity")} AS unit_cost,
                row_number() OVER (
                    PARTITION BY part_number ORDER BY fact_rel DESC, fjobno DESC
                )::INT AS recency_rank
            FROM {jobs_sql}
            WHERE status = 'CLOSED' AND has_costs AND fquantity <> 0 AND fact_rel > {after}
                AND part_number IS NOT NULL
            QUALIFY recency_rank <= 10
        )
    )"""


def averages(jobs_sql: str = JOBS, after: str = FIVE_YEARS_AGO) -> str:
    """Build SQL for the job count and mean unit cost after trimming, per part and revision."""
    return f"""(
        SELECT part_number, revision, count(*) AS job_count,
            {divide_sql("sum(unit_cost)", "count(unit_cost)")} AS average_cost
        FROM {audit_trail_sql(jobs_sql, after)} WHERE cost_rank NOT IN (1, 10) AND revision IS NOT NULL
        GROUP BY part_number, revision
    )"""


AVERAGE_COST = f"""
SELECT part_number AS PartNumber, revision AS Revision, fdescript AS Description,
    fstdcost AS StandardCost, average_cost AS Average_Cost, job_count AS JobCount
FROM {ITEMS} LEFT JOIN {averages()} USING (part_number, revision)
WHERE part_number IN {REQUESTED}
"""

AVERAGE_COST_TRAIL = f"""
SELECT *, CASE cost_rank WHEN 1 THEN 'DROPPED_LOW' WHEN 10 THEN 'DROPPED_HIGH' ELSE 'KEPT' END
    AS verdict
FROM {audit_trail_sql()}
"""

ROLLING_AVERAGE_COST = f"""
WITH replay AS (
    SELECT *, list_sort(list(unit_cost) OVER (
        PARTITION BY part_number ORDER BY fact_rel, fjobno
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))[2:9] AS kept
    FROM {COSTED_JOBS}
)
SELECT fjobno, part_number, fact_rel, unit_cost, coalesce(len(kept), 0)::INT AS jobs_used,
    {divide_sql("list_sum(kept)", "len(kept)")} AS prior_average,
    (unit_cost - prior_average)::DECIMAL(28,6) AS estimate_error
FROM replay
"""
