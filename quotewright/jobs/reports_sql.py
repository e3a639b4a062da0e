"""DuckDB SQL equivalents of the report, export and risk rating job outputs."""

from quotewright.plans.average_cost_sql import AVERAGE_COST
from quotewright.plans.facts_sql import (
    REQUESTED,
    RFQ,
    SALES,
    annual_risk_sql,
    divide_sql,
)
from quotewright.plans.history_sql import MANUFACTURING_HISTORY, SALES_HISTORY

_CATEGORIES = (
    "unnest(['Manufacturing History', 'Sales History', 'Cost Analysis']) AS Category"
)
_REPORT_ROWS = f"""(
    SELECT 'Manufacturing History' AS Category, PartNumber FROM ({MANUFACTURING_HISTORY})
    UNION ALL SELECT 'Sales History', PartNumber FROM ({SALES_HISTORY})
    UNION ALL SELECT 'Cost Analysis', PartNumber FROM ({AVERAGE_COST})
)"""
_COUNTS = "count(PartNumber) AS Records, count(DISTINCT PartNumber) AS Unique_Parts"

REPORT_SUMMARY = f"""
SELECT Category, {_COUNTS}
FROM (SELECT {_CATEGORIES}) LEFT JOIN {_REPORT_ROWS} USING (Category) GROUP BY Category
"""

REPORT_COVERAGE = f"""
SELECT part_number AS PartNumber,
    count(*) FILTER (Category = 'Manufacturing History') AS manufacturing_rows,
    count(*) FILTER (Category = 'Sales History') AS sales_rows,
    count(*) FILTER (Category = 'Cost Analysis') AS cost_rows
FROM {REQUESTED} LEFT JOIN {_REPORT_ROWS} report ON report.PartNumber = part_number
GROUP BY part_number
"""

REPORT_BATCHES = f"""
WITH first_named AS (
    SELECT part_number AS PartNumber,
        if(min(received_at) < TIMESTAMP '2025-01-01', 1, 2) AS batch_no
    FROM {RFQ} GROUP BY part_number
)
SELECT batch_no, Category, {_COUNTS}
FROM (SELECT range::INT AS batch_no, {_CATEGORIES} FROM range(1, 3))
LEFT JOIN (FROM {_REPORT_ROWS} JOIN first_named USING (PartNumber)) USING (batch_no, Category)
GROUP BY batch_no, Category
"""


def _sanitize_text_sql(column: str) -> str:
    invalid_chars = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
    cleaned_sql = f"regexp_replace({column}, '{invalid_chars}', '', 'g')"
    return rf"nullif(regexp_replace({cleaned_sql}, '\r\n|\r', chr(10), 'g'), '') AS {column}"


COST_EXPORT = f"""
SELECT unnest(['csv', 'json', 'xml']) AS export_format,
    * REPLACE ({_sanitize_text_sql("PartNumber")}, {_sanitize_text_sql("Revision")}, {_sanitize_text_sql("Description")})
FROM ({AVERAGE_COST})
"""

RISK_CHANGES = f"""
WITH earned AS (
    SELECT part_number,
        coalesce(sum(amount) FILTER (forderdate >= '2019-07-01' AND forderdate < '2024-07-01'), 0)
            AS earlier,
        coalesce(sum(amount) FILTER (forderdate >= '2020-07-01' AND forderdate < '2025-07-01'), 0)
            AS later
    FROM {SALES} WHERE part_number IN {REQUESTED} GROUP BY part_number
)
SELECT part_number,
    {divide_sql("earlier", "6", 2)} AS old_avg_revenue, {divide_sql("later", "6", 2)} AS new_avg_revenue,
    {annual_risk_sql("earlier")} AS old_risk, {annual_risk_sql("later")} AS new_risk
FROM earned WHERE old_risk <> new_risk
"""
