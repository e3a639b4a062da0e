"""DuckDB reference SQL for the worksheets. Each query corresponds to a worksheet function."""

from quotewright.plans import bom_sql, history_sql, matching_sql, profile_sql
from quotewright.plans import facts_sql as facts
from quotewright.plans.average_cost_sql import averages, audit_trail_sql
from quotewright.plans.facts_sql import normalize_code_sql, divide_sql

_JOB = "fjobno AS job_no, part_number, revision"
_LINE = "fsono AS order_no, fenumber AS order_line"
_ITEM = "part_number, revision, facility"
_TWO_YEARS_AGO = "TIMESTAMP '2023-07-02'"
_ELIGIBLE = f"{facts.JOBS} WHERE status = 'CLOSED' AND fquantity <> 0 AND part_number IS NOT NULL"
_MADE = f"{facts.ITEMS} WHERE facility = 'DEFAULT' AND purchased <> 'Y'"

STARTED_JOBS = (
    f"SELECT {_JOB}, status FROM {facts.JOBS} WHERE status IN ('CLOSED', 'RELEASED')"
)
RECENT_BUILDS = f"SELECT {_JOB}, fact_rel AS released_at FROM {facts.BUILDS}"
DAYS_LEFT_IN_HISTORY = f"""
SELECT *, (released_at::DATE - DATE '2020-07-01')::INT AS days_left FROM ({RECENT_BUILDS})
"""
REQUESTED_JOBS = (
    f"SELECT {_JOB}, status FROM {facts.JOBS} WHERE part_number IN {facts.REQUESTED}"
)
OVERDUE_JOBS = f"""
SELECT * FROM ({history_sql.JOBS_DUE}) WHERE Status = 'RELEASED' AND DueDate < '2025-07-01'
"""
BOOKED_COSTS = f"""
SELECT fjobno AS job_no, fquantity AS quantity, flabact AS labor, fmatlact AS material,
    fovhdact AS overhead, fsetupact AS setup, fsubact AS subcontract, fothract AS other
FROM {facts.JOBS}
"""
JOB_TOTALS = (
    f"SELECT fjobno AS job_no, total::DECIMAL(18,5) AS total_cost FROM {facts.JOBS}"
)
JOB_UNIT_COSTS = f"""
SELECT fjobno AS job_no, {divide_sql("total", "fquantity")} AS unit_cost FROM {facts.JOBS}
"""
FULLY_COSTED_JOBS = f"SELECT {_JOB}, unit_cost FROM {facts.COSTED_JOBS}"
AVERAGING_CANDIDATES = f"""
SELECT {_JOB}, fquantity AS quantity FROM {_ELIGIBLE} AND fact_rel > {facts.FIVE_YEARS_AGO}
"""
BOM_COSTING_CANDIDATES = f"""
SELECT {_JOB}, fact_rel AS released_at FROM {_ELIGIBLE} AND fact_rel > {_TWO_YEARS_AGO}
"""
SAMPLED_JOBS = f"SELECT {_JOB}, unit_cost, recency_rank FROM {audit_trail_sql()}"
KEPT_JOBS = f"SELECT {_JOB}, unit_cost, cost_rank FROM {audit_trail_sql()} WHERE cost_rank NOT IN (1, 10)"
REVISION_AVERAGES = f"SELECT * FROM {averages()}"
ITEM_AVERAGES = f"""
SELECT {_ITEM}, fstdcost AS standard_cost, average_cost
FROM {facts.ITEMS} LEFT JOIN {averages()} USING (part_number, revision)
"""

LINE_VALUES = f"""
SELECT {_LINE}, (fquantity::DECIMAL(20,5) * fprice)::DECIMAL(33,10) AS line_value FROM soitem
"""
ORDER_PERIODS = """
SELECT fsono AS order_no, forderdate::DATE AS order_day,
    date_trunc('quarter', forderdate)::DATE AS order_quarter, year(forderdate)::INT AS order_year
FROM somast
"""
LATEST_ORDER_LINES = f"""
SELECT part_number, {_LINE} FROM {matching_sql.LATEST_ORDER_LINES} WHERE part_number IS NOT NULL
"""
RELEASES_BY_CUSTOMER = f"""
SELECT {_LINE}, frelease AS release_no, part_number, fcustno AS customer_no, fnetprice AS amount
FROM sorels JOIN {facts.ORDER_LINES} USING (fsono, fenumber) JOIN somast USING (fsono)
"""
LAST_RELEASES = f"SELECT {_LINE}, amount FROM {facts.LAST_RELEASES}"
ALL_SALES = f"""
SELECT {_LINE}, part_number, forderdate AS ordered_at, fquantity AS quantity, amount
FROM {facts.SALES}
"""
SALE_PRICES = f"""
SELECT {_LINE}, if(fquantity = 0, 0, {divide_sql("amount", "fquantity")}) AS listed_price,
    if(fquantity >= 1, {divide_sql("amount", "trunc(fquantity)", 2)}, 0) AS quoted_price
FROM {facts.SALES}
"""
PRICE_BASES = f"""
SELECT PartNumber AS part_number, * EXCLUDE (PartNumber, IsPriceBasis)
FROM {profile_sql.NEWEST_SALES} WHERE IsPriceBasis
"""

PART_SPELLINGS = f"""
SELECT DISTINCT part_number AS typed, {normalize_code_sql("part_number")} AS part_number FROM rfq
"""
LINES_NAMING_A_PART = (
    f"SELECT line_no, part_number FROM {facts.RFQ} WHERE part_number <> ''"
)
LINE_UNITS = (
    "SELECT line_no, quantity, coalesce(trunc(quantity), 0)::BIGINT AS units FROM rfq"
)
PART_KEYS = f"SELECT * FROM {facts.REQUESTED}"
FIRST_LINES = f"""
SELECT part_number, line_no, quote_no, revision, quantity FROM {facts.RFQ} WHERE part_number <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY part_number)
"""
ITEM_MASTER = f"""
SELECT {_ITEM}, fdescript AS description, purchased, fprice AS base_price,
    fstdcost AS standard_cost, fonhand AS on_hand, fonorder AS on_order, fbook AS booked,
    fdisplcost AS unit_labor, fdispmcost AS unit_material, fdispocost AS unit_overhead
FROM {facts.ITEMS}
"""
ITEMS_IN_CENTS = f"""
SELECT {_ITEM}, round(fprice, 2)::DECIMAL(28,2) AS base_price,
    round(fstdcost, 2)::DECIMAL(28,2) AS standard_cost
FROM {facts.ITEMS}
"""
QUOTED_ITEMS = f"""
SELECT {_ITEM}, fdescript AS description
FROM {facts.ITEMS} SEMI JOIN {facts.RFQ} USING (part_number, revision)
"""
ITEMS_WITH_LAST_ORDER = matching_sql.ALL_MATCHES
MADE_ITEMS = f"SELECT {_ITEM} FROM {_MADE}"
BOM_POSITIONS = f"""
SELECT DISTINCT {normalize_code_sql("fparent")} AS parent, {normalize_code_sql("fparentrev")} AS parent_rev,
    {normalize_code_sql("fcomponent")} AS component, {normalize_code_sql("fcomprev")} AS component_rev, fqty AS quantity
FROM inboms
"""
LABELLED_POSITIONS = (
    f"SELECT * REPLACE (parent || ' - ' AS parent) FROM ({BOM_POSITIONS})"
)
COSTED_POSITIONS = f"""
SELECT DISTINCT bom.*, fstdcost AS standard_cost, average_cost
FROM (FROM {_MADE}) LEFT JOIN {averages(after=_TWO_YEARS_AGO)} USING (part_number, revision)
JOIN ({BOM_POSITIONS}) bom ON component = part_number AND component_rev = revision
"""
LEVEL_SIZES = f"""
SELECT root_part, root_rev, level, count(*) AS count FROM ({bom_sql.EXPLODED_BOM}) GROUP BY ALL
"""


def _summary_sql(columns: str) -> str:
    return f"SELECT PartNumber, {columns} FROM ({profile_sql.PART_SUMMARY})"


BUILD_TOTALS = _summary_sql("TotalBuilds")
REVISION_ENTRIES = (
    f"SELECT PartNumber, Revision, Builds FROM ({history_sql.BUILDS_BY_REVISION})"
)
MEAN_COSTS = _summary_sql("SQLCost")
STANDARD_COSTS = _summary_sql("recentSTDcost")
YEARLY_AVERAGES = _summary_sql("AvgAnnualRevenue")
MARGINS = _summary_sql("RecentUnitPrice, SQLCost, estimatedmargin")
RATINGS = _summary_sql(
    "PotentialRevenue, RiskByPotential, AvgAnnualRevenue, RiskByAvgAnnual"
)
SALES_ENTRIES = f"""
SELECT PartNumber, "Position" - 1 AS entry, OrderDate, Qty, SONumber, UnitPrice
FROM ({profile_sql.RECENT_SALES})
"""
SALES_TABLES = f"SELECT PartNumber, sales_table FROM ({profile_sql.PROFILE_TEXTS})"
_EVERY_PART = f"""
SELECT DISTINCT {normalize_code_sql("fpartno")} AS PartNumber, '' AS CurrentRevision, 0 AS RFQQty
FROM (SELECT fpartno FROM inmast UNION SELECT fpartno FROM soitem)
"""
PRICE_BOOK = f"""
SELECT PartNumber AS part_number, RecentUnitPrice AS unit_price, SQLCost AS unit_cost,
    estimatedmargin AS margin
FROM ({profile_sql.part_summary_sql(_EVERY_PART)}) WHERE unit_price > 0 OR unit_cost <> 0
"""

ORDERED_HISTORY = history_sql.MANUFACTURING_HISTORY
ORDERED_BOM = bom_sql.BOM_COST
COMBINED_MATCHES = f"""
SELECT if(mentions = 1, 'ONCE', 'REPEATEDLY') AS asked, found.*
FROM ({matching_sql.PART_MATCH}) found
JOIN (SELECT part_number, count(*) AS mentions FROM {facts.RFQ} GROUP BY ALL)
    ON part_number = FPARTNO
"""
LISTING_SIZES = f"""
SELECT 'Jobs Due' AS Category, count(*) AS Records, count(DISTINCT PartNumber) AS Unique_Parts
FROM ({history_sql.JOBS_DUE})
UNION ALL
SELECT 'Sales Releases', count(*), count(DISTINCT PartNumber) FROM ({history_sql.SALES_RELEASES})
"""
JOBS_DUE_AS_CSV = history_sql.JOBS_DUE
SUMMARY_AS_JSON = profile_sql.PART_SUMMARY
REPORTED_SALES = history_sql.SALES_HISTORY
