"""DuckDB SQL equivalents of the queries in ``history``."""

from quotewright.plans.facts_sql import (
    BUILDS,
    JOBS,
    ORDER_LINES,
    REQUESTED,
    REQUESTED_SALES,
    divide_sql,
)

_JOB_COLUMNS = """fjobno AS JobNumber, part_number AS PartNumber, revision AS Revision,
    fddue_date AS DueDate, fquantity AS Quantity, fcus_id AS Customer, status AS Status"""
_SHOP_COSTS = (
    "flabact AS Labor, fmatlact AS Material, fovhdact AS Overhead, fsetupact AS Setup"
)
_ORDER_COLUMNS = """fsono AS SalesOrderNumber, fcustno AS CustomerNumber, fcompany AS CustomerName,
    part_number AS PartNumber"""

MANUFACTURING_HISTORY = f"""
SELECT {_JOB_COLUMNS}, fact_rel AS ReleaseDate, {_SHOP_COSTS}, fsubact AS Subcontract, fothract AS Other,
    total::DECIMAL(28,5) AS TotalCost, {divide_sql("total", "fquantity")} AS UnitCost
FROM {BUILDS} WHERE part_number IN {REQUESTED}
"""

SALES_HISTORY = f"""
SELECT {_ORDER_COLUMNS}, revision AS Revision, status AS ItemStatus, fquantity AS OrderedQty,
    if(fquantity = 0, 0, {divide_sql("amount", "fquantity")}) AS UnitPrice,
    amount AS TotalValue, forderdate AS OrderDate
FROM {REQUESTED_SALES}
"""

BUILDS_BY_REVISION = f"""
SELECT part_number AS PartNumber, revision AS Revision, count(*) AS Builds,
    sum(count(*)) OVER (PARTITION BY part_number)::BIGINT AS TotalBuilds
FROM {BUILDS} WHERE part_number IN {REQUESTED}
GROUP BY part_number, revision
QUALIFY revision IS NOT NULL
"""

JOBS_DUE = f"""
SELECT {_JOB_COLUMNS}, {_SHOP_COSTS}, fsubact AS Sub
FROM {JOBS} WHERE status IN ('CLOSED', 'RELEASED') AND fddue_date >= TIMESTAMP '2021-05-23'
"""

SALES_RELEASES = f"""
SELECT {_ORDER_COLUMNS}, status AS ItemStatus, fquantity AS OrderedQty, fnetprice AS UnitPrice,
    (fquantity::DECIMAL(20,5) * fnetprice)::DECIMAL(33,10) AS TotalValue, forderdate AS OrderDate
FROM sorels JOIN {ORDER_LINES} USING (fsono, fenumber) JOIN somast USING (fsono)
"""
