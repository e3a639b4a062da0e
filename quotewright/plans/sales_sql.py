"""DuckDB SQL equivalents of the queries in ``sales``."""

from quotewright.plans.facts_sql import (
    BUILDS,
    COSTED_JOBS,
    FIVE_YEARS_AGO,
    NEWEST_SALE_FIRST,
    DATED_ORDER_LINES,
    PRICED_SALES,
    REQUESTED_SALES,
    SALES,
    divide_sql,
)

CUSTOMER_PART_SALES = f"""
SELECT part_number, fcustno AS customer_no,
    first(fcompany ORDER BY {NEWEST_SALE_FIRST}) AS customer_name,
    count(*) AS line_count, count(DISTINCT fsono) AS order_count,
    coalesce(sum(fquantity), 0)::DECIMAL(28,5) AS quantity,
    coalesce(sum(amount), 0)::DECIMAL(28,5) AS revenue,
    min(forderdate) AS first_order, max(forderdate) AS last_order,
    first({divide_sql("amount", "fquantity")} ORDER BY {NEWEST_SALE_FIRST})
        FILTER (amount > 0 AND fquantity > 0) AS last_price
FROM {REQUESTED_SALES} WHERE fcustno IS NOT NULL
GROUP BY part_number, fcustno
"""

CUSTOMER_PRICE_SPREAD = f"""
SELECT part_number, order_year, count(*) AS customers,
    first(fcustno ORDER BY paid, fcustno) AS low_customer, min(paid) AS low_price,
    first(fcustno ORDER BY paid DESC, fcustno) AS high_customer, max(paid) AS high_price,
    (high_price - low_price)::DECIMAL(28,6) AS spread
FROM (
    SELECT part_number, year(forderdate)::INT AS order_year, fcustno,
        {divide_sql("sum(amount)", "sum(fquantity)")} AS paid
    FROM {PRICED_SALES} WHERE fcustno IS NOT NULL GROUP BY part_number, order_year, fcustno
)
GROUP BY part_number, order_year HAVING customers >= 2
"""

REALIZED_MARGINS = f"""
SELECT fsono, fenumber, sale.part_number, forderdate, price, fjobno AS job_number, unit_cost,
    (price - unit_cost)::DECIMAL(28,6) AS unit_margin
FROM {PRICED_SALES} sale ASOF LEFT JOIN (
    SELECT * FROM {COSTED_JOBS}
    QUALIFY fjobno = max(fjobno) OVER (PARTITION BY part_number, fact_rel)
) job ON job.part_number = sale.part_number AND forderdate >= fact_rel
"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT part_number, revenue, row_number() OVER best AS revenue_rank,
        sum(revenue) OVER best::DECIMAL(28,5) AS cumulative_revenue, sum(revenue) OVER () AS overall
    FROM (
        SELECT part_number, sum(amount)::DECIMAL(28,5) AS revenue FROM {SALES}
        WHERE forderdate >= {FIVE_YEARS_AGO} GROUP BY part_number HAVING revenue > 0
    )
    WINDOW best AS (ORDER BY revenue DESC, part_number)
)
SELECT * EXCLUDE (overall), CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * overall THEN 'A'
    WHEN 100 * (cumulative_revenue - revenue) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

REORDER_INTERVALS = f"""
WITH order_day AS (
    SELECT DISTINCT part_number, fcustno AS customer_no, forderdate::DATE AS day FROM {DATED_ORDER_LINES}
    WHERE part_number IS NOT NULL AND fcustno IS NOT NULL AND forderdate < TIMESTAMP '2025-07-01'
), spaced AS (
    SELECT *, day - lag(day) OVER (PARTITION BY part_number, customer_no ORDER BY day) AS gap
    FROM order_day
)
SELECT part_number, customer_no, count(*) AS order_days, max(day) AS last_order,
    median(gap)::DECIMAL(10,1) AS median_gap, max(gap)::INT AS longest_gap,
    (DATE '2025-07-01' - last_order)::INT AS days_silent, days_silent > longest_gap AS overdue
FROM spaced GROUP BY part_number, customer_no HAVING order_days >= 2
"""

BUILT_VERSUS_SOLD = f"""
WITH made AS (
    SELECT part_number, year(fact_rel)::INT AS calendar_year, sum(fquantity) AS units
    FROM {BUILDS} GROUP BY ALL
), sold AS (
    SELECT part_number, year(forderdate)::INT AS calendar_year, sum(fquantity) AS units
    FROM {DATED_ORDER_LINES} WHERE forderdate >= {FIVE_YEARS_AGO} GROUP BY ALL
)
SELECT part_number, calendar_year, coalesce(made.units, 0)::DECIMAL(28,5) AS built_qty,
    coalesce(sold.units, 0)::DECIMAL(28,5) AS ordered_qty,
    sum(built_qty - ordered_qty) OVER (PARTITION BY part_number ORDER BY calendar_year)
        ::DECIMAL(28,5) AS running_surplus
FROM made FULL JOIN sold USING (part_number, calendar_year) WHERE part_number IS NOT NULL
"""
