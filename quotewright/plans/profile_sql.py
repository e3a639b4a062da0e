"""DuckDB SQL equivalents of the queries in ``profile`` and ``rendering``."""

from collections.abc import Sequence

from quotewright.plans.average_cost_sql import AVERAGE_COST, averages
from quotewright.plans.facts_sql import (
    BUILDS,
    FIVE_YEARS_AGO,
    ITEMS,
    NEWEST_SALE_FIRST,
    REQUESTED,
    REQUESTED_SALES,
    SALES,
    annual_risk_sql,
    normalize_code_sql,
    divide_sql,
    potential_risk_sql,
)
from quotewright.plans.history_sql import MANUFACTURING_HISTORY
from quotewright.plans.requests_sql import REQUESTED_PARTS

NEWEST_SALES = f"""(
    SELECT *, UnitPrice > 0 AND count(*) FILTER (UnitPrice > 0) OVER (
        PARTITION BY PartNumber ORDER BY "Position") = 1 AS IsPriceBasis
    FROM (
        SELECT part_number AS PartNumber,
            row_number() OVER (PARTITION BY part_number ORDER BY {NEWEST_SALE_FIRST})::INT
                AS "Position",
            forderdate::DATE AS OrderDate, coalesce(trunc(fquantity), 0)::BIGINT AS Qty,
            fsono AS SONumber, coalesce(amount, 0) AS TotalValue,
            if(Qty > 0, {divide_sql("TotalValue", "Qty", 2)}, 0) AS UnitPrice
        FROM {SALES} WHERE forderdate >= {FIVE_YEARS_AGO}
        QUALIFY "Position" <= 5
    )
)"""

RECENT_SALES = f"SELECT * FROM {NEWEST_SALES} WHERE PartNumber IN {REQUESTED}"

ANNUAL_REVENUE = f"""
SELECT grid.part_number AS PartNumber, grid.year::INT AS "Year",
    coalesce(sum(amount), 0)::DECIMAL(28,5) AS Revenue
FROM (SELECT part_number, unnest(range(2020, 2026)) AS year FROM {REQUESTED}) grid
LEFT JOIN {REQUESTED_SALES} sale
    ON sale.part_number = grid.part_number AND year(forderdate) = grid.year
GROUP BY grid.part_number, grid.year
"""


def part_summary_sql(requests_sql: str) -> str:
    """Build flat-profile SQL from a query of ``PartNumber``, ``CurrentRevision`` and ``RFQQty``."""
    return f"""
    WITH built AS (
        SELECT part_number AS PartNumber, count(*) AS builds FROM {BUILDS} GROUP BY part_number
    ), earned AS (
        SELECT part_number AS PartNumber, sum(amount) AS earnings FROM {SALES}
        WHERE forderdate >= {FIVE_YEARS_AGO} AND year(forderdate) <= 2025 GROUP BY part_number
    ), costed AS (
        SELECT part_number AS PartNumber, sum(average_cost) AS costs, count(average_cost) AS n,
            first(fstdcost ORDER BY revision, facility, fstdcost)
                FILTER (fstdcost IS NOT NULL) AS standard
        FROM {ITEMS} LEFT JOIN {averages()} USING (part_number, revision) GROUP BY part_number
    ), basis AS (
        SELECT * FROM {NEWEST_SALES} WHERE IsPriceBasis
    )
    SELECT PartNumber, CurrentRevision, coalesce(builds, 0) AS TotalBuilds,
        {divide_sql("coalesce(earnings, 0)", "6", 2)} AS AvgAnnualRevenue, RFQQty,
        coalesce(Qty, 0) AS RecentSOQty, OrderDate AS RecentSODate,
        coalesce(UnitPrice, 0) AS RecentUnitPrice,
        coalesce({divide_sql("costs", "n", 2)}, 0) AS SQLCost,
        round(coalesce(standard, 0), 2)::DECIMAL(28,2) AS recentSTDcost,
        (RFQQty * RecentUnitPrice)::DECIMAL(28,2) AS PotentialRevenue,
        CASE WHEN UnitPrice IS NULL THEN 0 WHEN costs IS NULL THEN 1
            ELSE {divide_sql("n * UnitPrice - costs", "n * UnitPrice", 2)} END AS estimatedmargin,
        {potential_risk_sql("PotentialRevenue")} AS RiskByPotential,
        {annual_risk_sql("earnings")} AS RiskByAvgAnnual
    FROM ({requests_sql})
    LEFT JOIN built USING (PartNumber) LEFT JOIN earned USING (PartNumber)
    LEFT JOIN costed USING (PartNumber) LEFT JOIN basis USING (PartNumber)
    """


def named_part_summary_sql(part_numbers: Sequence[str]) -> str:
    """Build flat-profile SQL for the given part numbers."""
    part_literals = ", ".join(
        "'" + part.replace("'", "''") + "'" for part in part_numbers
    )
    return part_summary_sql(f"""
        SELECT PartNumber, if(RFQQty IS NULL, '05', CurrentRevision) AS CurrentRevision,
            coalesce(RFQQty, 0) AS RFQQty
        FROM (SELECT DISTINCT {normalize_code_sql("name")} AS PartNumber FROM unnest([{part_literals}]) AS named(name))
        LEFT JOIN ({REQUESTED_PARTS}) USING (PartNumber)
    """)


PART_SUMMARY = part_summary_sql(REQUESTED_PARTS)

MARGIN_METRICS = f"""
SELECT PartNumber, CurrentRevision, RFQQty, RecentUnitPrice, PotentialRevenue,
    (SELECT max(Average_Cost) FROM ({AVERAGE_COST})
        WHERE PartNumber = part.PartNumber AND Revision = part.CurrentRevision
    ) AS AvgCostCurrentRev,
    RecentUnitCost, coalesce(TotalValue, 0) AS RecentTotalValue,
    (RecentUnitPrice - RecentUnitCost)::DECIMAL(28,6) AS UnitMargin,
    (PotentialRevenue - RecentUnitCost * RFQQty)::DECIMAL(38,6) AS TotalMargin
FROM ({PART_SUMMARY}) part
LEFT JOIN (SELECT * FROM {NEWEST_SALES} WHERE IsPriceBasis) USING (PartNumber)
LEFT JOIN (
    SELECT PartNumber, first(UnitCost ORDER BY ReleaseDate DESC, JobNumber DESC) AS RecentUnitCost
    FROM ({MANUFACTURING_HISTORY}) WHERE UnitCost IS NOT NULL GROUP BY PartNumber
) USING (PartNumber)
"""

PROFILE_TEXTS = f"""
SELECT PartNumber, TotalBuilds, SQLCost, coalesce(line_count, 0) AS SalesLines,
    concat('OrderDate\tOrderedQty\tSalesOrderNumber\tUnitPrice\n', table_lines) AS sales_table,
    concat('Part ', PartNumber, '\nBuilds: ', TotalBuilds,
        ' in the last 5 years, at an average unit cost of ', SQLCost,
        '\nSales lines in that time: ', SalesLines, '. The newest:\n', sales_table) AS summary_text
FROM ({PART_SUMMARY})
LEFT JOIN (
    SELECT part_number AS PartNumber, count(*) AS line_count FROM {REQUESTED_SALES} GROUP BY ALL
) USING (PartNumber)
LEFT JOIN (
    SELECT PartNumber, string_agg(
        concat(OrderDate, '\t', Qty, '\t\t', if(SONumber = '', 'N/A', SONumber), '\t\t\t',
            UnitPrice, '\n'), '' ORDER BY "Position") AS table_lines
    FROM {NEWEST_SALES} GROUP BY PartNumber
) USING (PartNumber)
"""
