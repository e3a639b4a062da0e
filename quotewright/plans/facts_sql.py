"""Shared DuckDB SQL fragments for reproducing the analyses over the stored tables."""

FIVE_YEARS_AGO = "TIMESTAMP '2020-07-01'"
TOTAL_COST = "(flabact + fmatlact + fovhdact + fsetupact + fsubact + fothract)"


def normalize_code_sql(column: str) -> str:
    """Return SQL that trims trailing spaces from a code and uppercases it."""
    return f"upper(rtrim({column}, ' '))"


def divide_sql(numerator: str, denominator: str, scale: int = 6) -> str:
    """Return SQL for exact division, rounded half up to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    a, b = (
        f"(({x})::DECIMAL(38,6) * 1000000)::HUGEINT" for x in (numerator, denominator)
    )
    unscaled = f"(2 * abs({a}) * {10**scale} + abs({b})) // nullif(2 * abs({b}), 0)"
    scale_factor = f"{10**-scale:.{scale}f}"
    return f"((sign({a}) * sign({b}) * ({unscaled}))::DECIMAL(28,0) * {scale_factor})::DECIMAL(28,{scale})"


def risk_rating_sql(amount: str, medium: int, high: int, very_high: int) -> str:
    """Return SQL that maps an amount to a risk rating using the given thresholds."""
    return f"""CASE WHEN {amount} >= {very_high} THEN 'Very High'
        WHEN {amount} >= {high} THEN 'High'
        WHEN {amount} >= {medium} THEN 'Medium' ELSE 'Low' END"""


def potential_risk_sql(revenue: str) -> str:
    """Return SQL for the risk rating of a quote's revenue."""
    return risk_rating_sql(revenue, 1_000, 10_000, 50_000)


def annual_risk_sql(total: str) -> str:
    """Return SQL for the risk rating of a total over six calendar years."""
    return risk_rating_sql(total, 6 * 10_000, 6 * 50_000, 6 * 250_000)


RFQ = f"""(
    SELECT * REPLACE ({normalize_code_sql("part_number")} AS part_number, {normalize_code_sql("revision")} AS revision) FROM rfq
)"""
ITEMS = f"""(
    SELECT *, {normalize_code_sql("fpartno")} AS part_number, {normalize_code_sql("frev")} AS revision,
        {normalize_code_sql("fac")} AS facility, {normalize_code_sql("fcpurchase")} AS purchased
    FROM inmast
)"""
_JOB_CODES = f"""{normalize_code_sql("fpartno")} AS part_number, {normalize_code_sql("fpartrev")} AS revision,
    {normalize_code_sql("fstatus")} AS status"""
JOBS = f"""(
    SELECT *, {_JOB_CODES}, jopact.fjobno IS NOT NULL AS has_costs, {TOTAL_COST} AS total
    FROM jomast LEFT JOIN jopact USING (fjobno)
)"""
JOB_CHANGES = f"""(
    SELECT DISTINCT *, {_JOB_CODES}, {TOTAL_COST} AS total,
        coalesce(flabact, fmatlact, fovhdact, fsetupact, fsubact, fothract) IS NOT NULL AS has_costs
    FROM job_changes
)"""
JOBS_AFTER_CHANGES = f"""(
    SELECT * FROM {JOBS} WHERE fjobno NOT IN (SELECT fjobno FROM job_changes)
    UNION ALL BY NAME
    SELECT * FROM {JOB_CHANGES}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY fjobno) AND op <> 'D'
)"""
ORDER_LINES = f"""(
    SELECT *, {normalize_code_sql("fpartno")} AS part_number, {normalize_code_sql("fpartrev")} AS revision,
        {normalize_code_sql("fcitemstatus")} AS status
    FROM soitem
)"""

REQUESTED = f"(SELECT DISTINCT part_number FROM {RFQ} WHERE part_number <> '')"
BUILDS = f"""(
    SELECT * FROM {JOBS} WHERE status IN ('CLOSED', 'RELEASED') AND fact_rel >= {FIVE_YEARS_AGO}
)"""
COSTED_JOBS = f"""(
    SELECT *, {divide_sql("total", "fquantity")} AS unit_cost FROM {JOBS}
    WHERE status = 'CLOSED' AND fquantity > 0
        AND part_number IS NOT NULL AND fact_rel IS NOT NULL AND total IS NOT NULL
)"""
DATED_ORDER_LINES = f"(SELECT * FROM {ORDER_LINES} JOIN somast USING (fsono) WHERE forderdate IS NOT NULL)"
LAST_RELEASES = """(
    SELECT fsono, fenumber, fnetprice AS amount FROM sorels
    QUALIFY row_number() OVER (
        PARTITION BY fsono, fenumber ORDER BY frelease DESC, fnetprice DESC NULLS LAST) = 1
)"""
SALES = f"""(
    SELECT * FROM {DATED_ORDER_LINES} JOIN {LAST_RELEASES} USING (fsono, fenumber)
    WHERE part_number IS NOT NULL
)"""
PRICED_SALES = f"""(
    SELECT *, {divide_sql("amount", "fquantity")} AS price FROM {SALES}
    WHERE fquantity > 0 AND amount > 0
)"""
REQUESTED_SALES = f"""(
    SELECT * FROM {SALES} WHERE forderdate >= {FIVE_YEARS_AGO} AND part_number IN {REQUESTED}
)"""
NEWEST_SALE_FIRST = "forderdate DESC, fsono DESC, fenumber"
