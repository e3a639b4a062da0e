"""DuckDB SQL equivalents of the queries in ``matching``."""

from quotewright.plans.facts_sql import (
    BUILDS,
    FIVE_YEARS_AGO,
    ITEMS,
    ORDER_LINES,
    DATED_ORDER_LINES,
    REQUESTED,
    RFQ,
)

LATEST_ORDER_LINES = f"""(
    SELECT * FROM {ORDER_LINES}
    QUALIFY row_number() OVER (PARTITION BY part_number ORDER BY fsono DESC, fenumber) = 1
)"""

ALL_MATCHES = f"""
SELECT part_number AS FPARTNO, item.revision AS FREV, item.fprice AS BASE_PRICE, fonhand AS FONHAND,
    fonorder AS FONORDER, fbook AS FBOOK, fdisplcost AS FDISPLCOST, fdispmcost AS FDISPMCOST,
    fdispocost AS FDISPOCOST, fdescript AS DESCRIPTION, line.fsono AS FSONO,
    line.revision AS LAST_ORDER_REV, line.fprice AS SO_PRICE, line.fquantity AS LAST_ORDER_QTY
FROM {ITEMS} item LEFT JOIN {LATEST_ORDER_LINES} line USING (part_number)
"""

PART_MATCH = f"SELECT * FROM ({ALL_MATCHES}) WHERE FPARTNO IN {REQUESTED}"

LINE_CLASSES = f"""
WITH item AS {ITEMS}, build AS {BUILDS}, evidence AS (
    SELECT line_no, part_number, revision,
        EXISTS (FROM item WHERE part_number = line.part_number AND part_number <> '') AS in_master,
        EXISTS (FROM item WHERE part_number = line.part_number AND part_number <> ''
            AND revision = line.revision) AS revision_in_master,
        (SELECT count(*) FROM build
            WHERE part_number = line.part_number AND part_number <> '') AS builds,
        (SELECT count(*) FROM build WHERE part_number = line.part_number AND part_number <> ''
            AND revision = line.revision) AS revision_builds,
        (SELECT max(fact_rel) FROM build
            WHERE part_number = line.part_number AND part_number <> '') AS last_built,
        EXISTS (FROM {DATED_ORDER_LINES} WHERE part_number = line.part_number AND part_number <> ''
            AND forderdate >= {FIVE_YEARS_AGO}) AS sold_before
    FROM {RFQ} line
)
SELECT *, CASE WHEN part_number IS NULL OR part_number = '' THEN 'NO_PART'
    WHEN revision_builds > 0 THEN 'REPEAT' WHEN builds > 0 THEN 'OTHER_REVISION'
    WHEN in_master OR sold_before THEN 'KNOWN' ELSE 'NEW' END AS line_class
FROM evidence
"""

PART_NUMBER_SUGGESTIONS = f"""
WITH known AS (
    SELECT DISTINCT part_number AS suggested_part,
        regexp_replace(part_number, '[^A-Z0-9]', '', 'g') AS known_text
    FROM {ITEMS}
), unmatched AS (
    SELECT part_number, regexp_replace(part_number, '[^A-Z0-9]', '', 'g') AS asked_text
    FROM {REQUESTED} WHERE part_number NOT IN (SELECT suggested_part FROM known)
), near AS (
    SELECT part_number, suggested_part, levenshtein(asked_text, known_text)::INT AS distance
    FROM unmatched JOIN known ON levenshtein(asked_text, known_text) <= 1
    WHERE asked_text <> '' AND known_text <> ''
)
SELECT part_number,
    row_number() OVER (PARTITION BY part_number ORDER BY distance, suggested_part)::INT
        AS suggestion_rank,
    suggested_part, distance
FROM near QUALIFY suggestion_rank <= 3
"""
