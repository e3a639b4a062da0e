"""DuckDB SQL equivalents of the queries in ``requests``."""

from quotewright.plans.facts_sql import RFQ

REQUESTED_PARTS = f"""
SELECT part_number AS PartNumber, count(*) OVER part AS RFQLines, line_no AS FirstLineNo,
    CASE WHEN count(revision) OVER part > 0 THEN revision ELSE '05' END AS CurrentRevision,
    coalesce(trunc(quantity), 0)::BIGINT AS RFQQty
FROM {RFQ}
WHERE part_number <> ''
WINDOW part AS (PARTITION BY part_number)
QUALIFY line_no = min(line_no) OVER part
"""
