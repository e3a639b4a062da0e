"""DuckDB SQL equivalents of the snapshot, audit and table maintenance job outputs."""

from quotewright.plans.average_cost_sql import averages
from quotewright.plans.costs_sql import COST_ENTRIES
from quotewright.plans.facts_sql import JOBS_AFTER_CHANGES, RFQ, normalize_code_sql

SNAPSHOT_CONTROL_TOTALS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(DISTINCT {key}) AS distinct_keys,
        coalesce(sum({measure}), 0)::DECIMAL(28,5) AS control_total
    FROM {table}"""
    for table, key, measure in (
        ("inmast", normalize_code_sql("fpartno"), "fstdcost"),
        ("inboms", normalize_code_sql("fparent"), "fqty"),
        ("jomast", normalize_code_sql("fpartno"), "fquantity"),
        ("jopact", "fjobno", "fmatlact"),
        ("somast", "fcustno", "0"),
        ("soitem", normalize_code_sql("fpartno"), "fquantity"),
        ("sorels", "fsono", "fnetprice"),
    )
)

_REQUESTED_PARTS_FILTER = f"{normalize_code_sql('fpartno')} IN (SELECT part_number FROM {RFQ} WHERE part_number <> '')"

EXTRACT_CONTROL_TOTALS = f"""
WITH inmast AS (FROM main.inmast WHERE {_REQUESTED_PARTS_FILTER}),
    jomast AS (FROM main.jomast WHERE {_REQUESTED_PARTS_FILTER}),
    soitem AS (FROM main.soitem WHERE {_REQUESTED_PARTS_FILTER}),
    jopact AS (FROM main.jopact SEMI JOIN jomast USING (fjobno)),
    somast AS (FROM main.somast SEMI JOIN soitem USING (fsono)),
    sorels AS (FROM main.sorels SEMI JOIN soitem USING (fsono, fenumber))
FROM ({SNAPSHOT_CONTROL_TOTALS}) WHERE table_name <> 'inboms'
"""


def _item_join_condition(part_column: str, revision_column: str) -> str:
    key_pairs = ((f"a.{part_column}", "b.fpartno"), (f"a.{revision_column}", "b.frev"))
    return " AND ".join(
        f"{normalize_code_sql(left)} = {normalize_code_sql(right)}"
        for left, right in key_pairs
    )


_JOB_JOIN_CONDITION = "a.fjobno = b.fjobno"
_LINE_JOIN_CONDITION = "a.fsono = b.fsono AND a.fenumber = b.fenumber"

INTEGRITY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,
        count(*) AS rows_failed
    FROM {table} a WHERE NOT EXISTS (FROM {referenced_table} b WHERE {join_condition})"""
    for check_name, table, referenced_table, join_condition in (
        ("job_without_costs", "jomast", "jopact", _JOB_JOIN_CONDITION),
        ("costs_without_job", "jopact", "jomast", _JOB_JOIN_CONDITION),
        (
            "job_unknown_item",
            "jomast",
            "inmast",
            _item_join_condition("fpartno", "fpartrev"),
        ),
        (
            "line_unknown_item",
            "soitem",
            "inmast",
            _item_join_condition("fpartno", "fpartrev"),
        ),
        ("line_without_header", "soitem", "somast", "a.fsono = b.fsono"),
        ("line_without_release", "soitem", "sorels", _LINE_JOIN_CONDITION),
        ("release_without_line", "sorels", "soitem", _LINE_JOIN_CONDITION),
        (
            "component_unknown_item",
            "inboms",
            "inmast",
            _item_join_condition("fcomponent", "fcomprev"),
        ),
    )
)

MERGED_JOBS = f"""
SELECT fjobno, fpartno, fpartrev, fstatus, fquantity, fcus_id, fact_rel, fddue_date,
    flabact, fmatlact, fovhdact, fsetupact, fsubact, fothract, change_id AS last_change_id
FROM {JOBS_AFTER_CHANGES}
"""

REFRESHED_AVERAGES = f"""
SELECT part_number, revision, was.average_cost AS old_average_cost, was.job_count AS old_job_count,
    now.average_cost AS new_average_cost, now.job_count AS new_job_count,
    CASE WHEN old_job_count IS NULL THEN 'ADDED' WHEN new_job_count IS NULL THEN 'REMOVED'
        WHEN old_job_count <> new_job_count OR old_average_cost IS DISTINCT FROM new_average_cost
        THEN 'CHANGED' ELSE 'SAME' END AS change
FROM {averages()} was FULL JOIN {averages(JOBS_AFTER_CHANGES)} now USING (part_number, revision)
"""

STANDARD_COST_PERIODS = f"""
SELECT part_number, revision, facility, (row_number() OVER period)::INT AS version,
    changed_at AS valid_from, lead(changed_at) OVER period AS valid_to, standard_cost
FROM (
    FROM {COST_ENTRIES}
    WINDOW entry AS (PARTITION BY part_number, revision, facility ORDER BY changed_at)
    QUALIFY row_number() OVER entry = 1
        OR standard_cost IS DISTINCT FROM lag(standard_cost) OVER entry
)
WINDOW period AS (PARTITION BY part_number, revision, facility ORDER BY changed_at)
"""
