"""DuckDB SQL equivalent of ``prior_quotes``, comparing all pairs of requests that share a part."""

from quotewright.plans.facts_sql import RFQ

PRIOR_QUOTES = f"""
WITH requests AS (
    SELECT quote_no, min(received_at) AS time,
        count(DISTINCT part_number) FILTER (part_number <> '') AS part_count
    FROM {RFQ} GROUP BY quote_no
), parts AS (
    SELECT DISTINCT quote_no, time, part_count, part_number
    FROM {RFQ} JOIN requests USING (quote_no) WHERE part_number <> ''
), pairs AS (
    SELECT a.quote_no, b.quote_no AS prior_quote_no, b.time, count(*) AS shared_parts,
        a.part_count - count(*) AS added_parts, b.part_count - count(*) AS dropped_parts
    FROM parts a JOIN parts b USING (part_number)
    WHERE b.time < a.time OR (b.time = a.time AND b.quote_no < a.quote_no)
    GROUP BY a.quote_no, a.part_count, b.quote_no, b.part_count, b.time
), best AS (
    FROM pairs WHERE shared_parts >= added_parts + dropped_parts
    QUALIFY row_number() OVER (PARTITION BY quote_no ORDER BY
        shared_parts / (shared_parts + added_parts + dropped_parts) DESC,
        time DESC, prior_quote_no DESC) = 1
)
SELECT quote_no, part_count, prior_quote_no, shared_parts, added_parts, dropped_parts
FROM requests LEFT JOIN best USING (quote_no)
"""
