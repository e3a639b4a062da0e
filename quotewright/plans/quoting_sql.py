"""DuckDB SQL equivalents of the queries in ``quoting``."""

from quotewright.plans.facts_sql import (
    FIVE_YEARS_AGO,
    ITEMS,
    NEWEST_SALE_FIRST,
    DATED_ORDER_LINES,
    PRICED_SALES,
    REQUESTED,
    RFQ,
    divide_sql,
    potential_risk_sql,
)
from quotewright.plans.profile_sql import PART_SUMMARY


def middle_pair_sum_sql(values: str) -> str:
    """Build SQL that sums the lower and upper middle values of a sorted list (twice the median)."""
    return f"({values}[(len({values}) + 1) // 2] + {values}[len({values}) // 2 + 1])"


QUOTE_TOTALS = f"""
WITH line AS (
    SELECT quote_no, part_number, coalesce(trunc(quantity), 0)::BIGINT AS units,
        part_number <> '' AND line_no = min(line_no) OVER (PARTITION BY quote_no, part_number)
            AS is_first
    FROM {RFQ}
), quote AS (
    SELECT quote_no, count(*) AS line_count, count(*) FILTER (is_first) AS part_count,
        count(PartNumber) AS priced_parts,
        coalesce(sum(units * RecentUnitPrice), 0)::DECIMAL(28,2) AS potential_revenue,
        coalesce(sum(units * SQLCost), 0)::DECIMAL(28,2) AS estimated_cost
    FROM line LEFT JOIN (SELECT * FROM ({PART_SUMMARY}) WHERE RecentUnitPrice > 0)
        ON PartNumber = if(is_first, part_number, NULL)
    GROUP BY quote_no
)
SELECT *, if(potential_revenue > 0,
        {divide_sql("potential_revenue - estimated_cost", "potential_revenue", 2)}, 0) AS margin,
    {potential_risk_sql("potential_revenue")} AS risk
FROM quote
"""

_RATINGS = "unnest(['Low', 'Medium', 'High', 'Very High', 'ALL'])"

RISK_MATRIX = f"""
SELECT risk_by_potential, risk_by_avg_annual, count(PartNumber) AS parts,
    coalesce(sum(PotentialRevenue), 0)::DECIMAL(28,2) AS potential_revenue,
    coalesce(sum(AvgAnnualRevenue), 0)::DECIMAL(28,2) AS avg_annual_revenue,
    count(*) FILTER (estimatedmargin < 0) AS loss_making_parts
FROM (SELECT *, {_RATINGS} AS risk_by_avg_annual FROM (SELECT {_RATINGS} AS risk_by_potential))
LEFT JOIN ({PART_SUMMARY})
    ON risk_by_potential IN ('ALL', RiskByPotential)
    AND risk_by_avg_annual IN ('ALL', RiskByAvgAnnual)
GROUP BY risk_by_potential, risk_by_avg_annual
"""


def _last_sale_sql(keys: str) -> str:
    return f"""(
        SELECT * FROM {PRICED_SALES}
        QUALIFY row_number() OVER (PARTITION BY {keys}, forderdate ORDER BY {NEWEST_SALE_FIRST}) = 1
    )"""


LAST_PRICES = f"""
SELECT line_no, line.part_number, customer_no,
    own.price AS customer_price, own.fsono AS customer_order, own.forderdate AS customer_date,
    anyone.price AS any_price, anyone.fsono AS any_order, anyone.forderdate AS any_date
FROM {RFQ} line
ASOF LEFT JOIN {_last_sale_sql("part_number, fcustno")} own
    ON own.part_number = line.part_number AND own.fcustno = customer_no
    AND received_at >= own.forderdate
ASOF LEFT JOIN {_last_sale_sql("part_number")} anyone
    ON anyone.part_number = line.part_number AND received_at >= anyone.forderdate
WHERE line.part_number <> ''
"""

QUOTE_CONVERSION = f"""
SELECT line_no, quote_no, customer_no, line.part_number, fsono IS NOT NULL AS won,
    fsono AS order_number, (forderdate::DATE - received_at::DATE)::INT AS days_to_order
FROM {RFQ} line LEFT JOIN {DATED_ORDER_LINES} sale
    ON sale.part_number = line.part_number AND fcustno = customer_no
    AND forderdate::DATE BETWEEN received_at::DATE AND received_at::DATE + 90
WHERE line.part_number <> '' AND customer_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY forderdate, fsono) = 1
"""

STOCK_COVERAGE = f"""
WITH demand AS (
    SELECT * FROM {RFQ} WHERE part_number <> '' AND quantity > 0
    QUALIFY line_no = min(line_no) OVER (PARTITION BY quote_no, part_number)
), stock AS (
    SELECT part_number,
        coalesce(sum(fonhand), 0) + coalesce(sum(fonorder), 0) - coalesce(sum(fbook), 0) AS net
    FROM {ITEMS} GROUP BY part_number
), queue AS (
    SELECT line_no, part_number, quantity, if(net > 0, net, 0)::DECIMAL(28,5) AS available,
        sum(quantity) OVER (PARTITION BY part_number ORDER BY line_no) AS asked
    FROM demand LEFT JOIN stock USING (part_number)
)
SELECT * EXCLUDE (asked),
    (least(asked, available) - least(asked - quantity, available))::DECIMAL(15,5) AS allocated,
    (quantity - allocated)::DECIMAL(15,5) AS shortfall
FROM queue
"""

QUANTITY_PRICE_BREAKS = f"""
SELECT part_number, band_from, len(prices) AS line_count, prices[1] AS min_price,
    {divide_sql(middle_pair_sum_sql("prices"), "2")} AS median_price, prices[-1] AS max_price
FROM (
    SELECT part_number, list(price ORDER BY price) AS prices,
        CASE WHEN fquantity < 10 THEN 0 WHEN fquantity < 100 THEN 10 WHEN fquantity < 1000 THEN 100
            ELSE 1000 END AS band_from
    FROM {PRICED_SALES} WHERE forderdate >= {FIVE_YEARS_AGO} AND part_number IN {REQUESTED}
    GROUP BY part_number, band_from
)
"""
