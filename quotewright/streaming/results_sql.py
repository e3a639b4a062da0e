"""DuckDB SQL for the expected output of each stream once all input has been processed."""

from quotewright.plans.average_cost_sql import averages
from quotewright.plans.facts_sql import (
    FIVE_YEARS_AGO,
    ITEMS,
    JOB_CHANGES,
    JOBS_AFTER_CHANGES,
    LAST_RELEASES,
    DATED_ORDER_LINES,
    RFQ,
    divide_sql,
    potential_risk_sql,
)
from quotewright.plans.profile_sql import PART_SUMMARY

PRICED_LINES = f"""
SELECT line_no, part_number, units AS quantity, coalesce(RecentUnitPrice, 0) AS unit_price,
    coalesce(SQLCost, 0) AS unit_cost, coalesce(estimatedmargin, 0) AS margin,
    (units * unit_price)::DECIMAL(28,2) AS potential_revenue,
    {potential_risk_sql("potential_revenue")} AS risk
FROM (SELECT *, coalesce(trunc(quantity), 0)::BIGINT AS units FROM {RFQ})
LEFT JOIN ({PART_SUMMARY}) ON PartNumber = part_number
"""

WEEKLY_DEMAND = f"""
SELECT part_number, date_trunc('week', received_at)::DATE AS week_start, count(*) AS line_count,
    count(DISTINCT quote_no) AS quote_count, max(quantity) AS max_quantity
FROM {RFQ} WHERE part_number <> '' GROUP BY ALL
"""

OPEN_WORK = f"""
SELECT part_number, count(*) AS open_jobs, coalesce(sum(fquantity), 0)::DECIMAL(28,5) AS open_qty,
    coalesce(sum(list_sum([flabact, fmatlact, fovhdact, fsetupact, fsubact, fothract])), 0)
        ::DECIMAL(28,5) AS cost_so_far,
    min(fddue_date) AS next_due
FROM {JOBS_AFTER_CHANGES} WHERE status = 'RELEASED' AND part_number IS NOT NULL
GROUP BY part_number
"""

AVERAGE_COSTS = f"SELECT * FROM {averages()}"

COST_ALERTS = f"""
SELECT change_id, fjobno, part_number, revision, changed_at,
    {divide_sql("total", "fquantity")} AS unit_cost, standard_cost
FROM {JOB_CHANGES} JOIN (
    SELECT part_number, revision, max(fstdcost) AS standard_cost FROM {ITEMS}
    WHERE facility = 'DEFAULT' AND fstdcost > 0 GROUP BY ALL
) USING (part_number, revision)
WHERE op <> 'D' AND status = 'CLOSED' AND fquantity > 0 AND unit_cost > 2 * standard_cost
"""

CUSTOMER_REVENUE = f"""
SELECT fcustno AS customer_no, year(forderdate)::INT AS order_year, count(*) AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(28,5) AS revenue
FROM {DATED_ORDER_LINES} JOIN {LAST_RELEASES} USING (fsono, fenumber)
WHERE fcustno IS NOT NULL AND forderdate >= {FIVE_YEARS_AGO} GROUP BY ALL
"""

ORDER_LINKS = f"""
SELECT fsono, fenumber, part_number, customer_no, line_no, quote_no,
    (forderdate::DATE - received_at::DATE)::INT AS days_to_order
FROM {DATED_ORDER_LINES} JOIN {RFQ} USING (part_number)
WHERE part_number <> '' AND customer_no = fcustno AND days_to_order BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY fsono, fenumber ORDER BY received_at DESC, line_no) = 1
"""
