"""DuckDB SQL equivalents of the queries in ``costs``."""

from quotewright.plans.facts_sql import (
    BUILDS,
    COSTED_JOBS,
    FIVE_YEARS_AGO,
    normalize_code_sql,
    divide_sql,
)
from quotewright.plans.quoting_sql import middle_pair_sum_sql

COST_ENTRIES = f"""(
    FROM (
        SELECT {normalize_code_sql("fpartno")} AS part_number, {normalize_code_sql("frev")} AS revision,
            {normalize_code_sql("fac")} AS facility, changed_at, change_id, fstdcost AS standard_cost
        FROM inmast_changes
    )
    QUALIFY row_number() OVER (
        PARTITION BY part_number, revision, facility, changed_at ORDER BY change_id DESC) = 1
)"""

COST_TREND = f"""
WITH quarterly AS (
    SELECT part_number, date_trunc('quarter', fact_rel)::DATE AS quarter_start,
        count(*) AS job_count, sum(total) AS spent, sum(fquantity) AS made,
        {divide_sql("spent", "made")} AS cost
    FROM {COSTED_JOBS} GROUP BY part_number, quarter_start
)
SELECT part_number, quarter_start, job_count, cost AS unit_cost,
    (SELECT {divide_sql("sum(spent)", "sum(made)")} FROM quarterly
        WHERE part_number = now.part_number AND quarter_start
            BETWEEN now.quarter_start - INTERVAL 9 MONTH AND now.quarter_start) AS trailing_cost,
    year_ago_cost, (cost - year_ago_cost)::DECIMAL(28,6) AS yearly_change
FROM quarterly now LEFT JOIN (
    SELECT part_number, (quarter_start + INTERVAL 1 YEAR)::DATE AS quarter_start,
        cost AS year_ago_cost
    FROM quarterly
) USING (part_number, quarter_start)
"""

COST_ANOMALIES = f"""
WITH job AS (
    SELECT fjobno, part_number, unit_cost FROM {COSTED_JOBS} WHERE fact_rel > {FIVE_YEARS_AGO}
), centered AS (
    SELECT job.*, ({middle_pair_sum_sql("costs")} * 0.5)::DECIMAL(30,8) AS median_cost
    FROM job JOIN (
        SELECT part_number, list(unit_cost ORDER BY unit_cost) AS costs FROM job
        GROUP BY part_number HAVING count(*) >= 10
    ) USING (part_number)
), spread AS (
    SELECT part_number, ({middle_pair_sum_sql("gaps")} * 0.5)::DECIMAL(30,8) AS median_deviation
    FROM (
        SELECT part_number, list_sort(list(abs(unit_cost - median_cost))) AS gaps FROM centered
        GROUP BY part_number
    )
)
SELECT *, if(unit_cost > median_cost, 'HIGH', 'LOW') AS direction
FROM centered JOIN spread USING (part_number)
WHERE abs(unit_cost - median_cost) > 5 * median_deviation
"""

STANDARD_COST_VARIANCE = f"""
SELECT fjobno, job.part_number, job.revision, unit_cost, standard_cost,
    (unit_cost - standard_cost)::DECIMAL(28,6) AS unit_variance,
    round(total - standard_cost::DECIMAL(20,5) * fquantity, 2)::DECIMAL(28,2) AS total_variance
FROM {COSTED_JOBS} job LEFT JOIN (FROM {COST_ENTRIES} WHERE facility = 'DEFAULT') entry
    ON entry.part_number = job.part_number AND entry.revision = job.revision
    AND fact_rel >= changed_at
QUALIFY row_number() OVER (PARTITION BY fjobno ORDER BY changed_at DESC) = 1
"""

_BUCKET_TOTALS = """count(*) AS job_count,
    coalesce(sum(flabact), 0)::DECIMAL(28,5) AS labor,
    coalesce(sum(fmatlact), 0)::DECIMAL(28,5) AS material,
    coalesce(sum(fovhdact), 0)::DECIMAL(28,5) AS overhead,
    coalesce(sum(fsetupact), 0)::DECIMAL(28,5) AS setup,
    coalesce(sum(fsubact), 0)::DECIMAL(28,5) AS subcontract,
    coalesce(sum(fothract), 0)::DECIMAL(28,5) AS other,
    count(*) - count(total) AS incomplete_jobs"""

COST_BREAKDOWN = f"""
SELECT CASE WHEN grouping(customer_no) = 0 THEN if(grouping(release_year) = 0, 'CUSTOMER_YEAR',
        'CUSTOMER') ELSE if(grouping(release_year) = 0, 'YEAR', 'TOTAL') END AS grain,
    customer_no, release_year, {_BUCKET_TOTALS}
FROM (SELECT *, fcus_id AS customer_no, year(fact_rel)::INT AS release_year FROM {BUILDS})
GROUP BY CUBE (customer_no, release_year) HAVING job_count > 0
"""

REVISION_COST_CHANGE = f"""
SELECT *, lag(revision) OVER succession AS previous_revision,
    lag(unit_cost) OVER succession AS previous_cost,
    (unit_cost - previous_cost)::DECIMAL(28,6) AS cost_change
FROM (
    SELECT part_number, revision, count(*) AS job_count, min(fact_rel) AS first_built,
        {divide_sql("sum(total)", "sum(fquantity)")} AS unit_cost
    FROM {COSTED_JOBS} WHERE revision IS NOT NULL GROUP BY part_number, revision
)
WINDOW succession AS (PARTITION BY part_number ORDER BY first_built, revision)
"""

LOT_SIZE_COST_CURVE = f"""
WITH job AS (
    SELECT part_number, fquantity, (fquantity::DECIMAL(38,5) * 100000)::HUGEINT AS x,
        (total::DECIMAL(38,5) * 100000)::HUGEINT AS y
    FROM {COSTED_JOBS} WHERE fact_rel > {FIVE_YEARS_AGO}
)
SELECT part_number, count(*) AS job_count, min(fquantity) AS min_qty, max(fquantity) AS max_qty,
    (sum(y) * sum(x * x) - sum(x) * sum(x * y))
        / (count(*) * sum(x * x) - sum(x) * sum(x)) / 100000 AS lot_cost,
    (count(*) * sum(x * y) - sum(x) * sum(y))
        / (count(*) * sum(x * x) - sum(x) * sum(x)) AS piece_cost
FROM job GROUP BY part_number HAVING job_count >= 3 AND count(DISTINCT x) >= 2
"""
