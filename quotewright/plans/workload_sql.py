"""DuckDB SQL equivalent of the daily job load query in ``workload``."""

from quotewright.plans.facts_sql import JOBS

DAILY_JOB_LOAD = f"""
SELECT work_day, count(fjobno) AS job_count, coalesce(sum(fquantity), 0)::DECIMAL(28,5) AS units,
    count(DISTINCT part_number) AS part_count
FROM (SELECT DATE '2021-05-23' + range::INT AS work_day FROM range(1501))
LEFT JOIN (FROM {JOBS} WHERE status IN ('CLOSED', 'RELEASED'))
    ON work_day BETWEEN fact_rel::DATE AND fddue_date::DATE
GROUP BY work_day
"""
