"""DuckDB SQL equivalents of the ``bom_structure``, ``bom_explosion`` and ``lead_time`` queries."""

from quotewright.plans.average_cost_sql import averages
from quotewright.plans.facts_sql import (
    FIVE_YEARS_AGO,
    ITEMS,
    JOBS,
    RFQ,
    normalize_code_sql,
)

_GRAPH_CTES = f"""
RECURSIVE bom_row AS (
    SELECT DISTINCT {{'part': {normalize_code_sql("fparent")}, 'rev': {normalize_code_sql("fparentrev")}}} AS parent,
        {{'part': {normalize_code_sql("fcomponent")}, 'rev': {normalize_code_sql("fcomprev")}}} AS child, fqty
    FROM inboms
), edge AS (
    SELECT parent, child, coalesce(sum(fqty), 0)::DECIMAL(28,5) AS qty FROM bom_row GROUP BY ALL
), vertex AS (
    SELECT parent AS node FROM edge UNION SELECT child FROM edge
), reach(top, node) AS (
    SELECT parent, child FROM edge
    UNION SELECT top, child FROM reach JOIN edge ON parent = node
), looped AS (
    SELECT node FROM reach WHERE top = node
), above_loop AS (
    SELECT DISTINCT top AS node FROM reach SEMI JOIN looped USING (node)
), below_loop AS (
    SELECT DISTINCT reach.node FROM reach JOIN looped ON top = looped.node
), root AS (
    FROM (
        SELECT DISTINCT {{'part': part_number, 'rev': revision}} AS node FROM {RFQ}
        WHERE part_number IS NOT NULL AND revision IS NOT NULL
    ) ANTI JOIN above_loop USING (node)
)"""

EXPLODED_BOM = f"""
WITH {_GRAPH_CTES}, walk(top, parent, child, fqty, level) AS (
    SELECT node, node, node, 1::DECIMAL(15,5), 0 FROM root
    UNION
    SELECT top, bom_row.parent, bom_row.child, bom_row.fqty, level + 1
    FROM walk JOIN bom_row ON bom_row.parent = walk.child
)
SELECT top.part AS root_part, top.rev AS root_rev, walk.parent.part AS parent,
    walk.parent.rev AS parent_rev, child.part AS component, child.rev AS component_rev,
    fqty AS quantity, level
FROM walk QUALIFY max(level) OVER (PARTITION BY top) <= 100
"""

BOM_COST = f"""
SELECT DISTINCT root_part, root_rev, parent || ' - ' AS fparent, parent_rev AS fparentrev,
    component AS fcomponent, component_rev AS fcomprev, quantity AS fqty, level AS bomlvl, fstdcost,
    average_cost AS Average_Cost, job_count AS JobCount
FROM {ITEMS} LEFT JOIN {averages(after="TIMESTAMP '2023-07-02'")} USING (part_number, revision)
JOIN ({EXPLODED_BOM}) ON component = part_number AND component_rev = revision
WHERE facility = 'DEFAULT' AND purchased <> 'Y'
"""

GROSS_REQUIREMENTS = f"""
WITH {_GRAPH_CTES}, path(top, node, units, level) AS (
    SELECT node, node, 1::DOUBLE, 0 FROM root
    UNION ALL SELECT top, child, units * qty, level + 1 FROM path JOIN edge ON parent = node
)
SELECT top.part AS root_part, top.rev AS root_rev, node.part AS component,
    node.rev AS component_rev, sum(units) AS total_qty, min(level) AS min_level,
    max(level) AS max_level, bool_and(parent IS NULL) AS is_leaf
FROM path LEFT JOIN (SELECT DISTINCT parent FROM edge) ON parent = node
WHERE level > 0 GROUP BY ALL
"""

COST_ROLLUP = f"""
WITH {_GRAPH_CTES}, item AS (
    SELECT node, standard, labor, overhead,
        coalesce(bought, false) OR NOT EXISTS (FROM edge WHERE parent = node) AS terminal
    FROM vertex LEFT JOIN (
        SELECT {{'part': part_number, 'rev': revision}} AS node, max(purchased) = 'Y' AS bought,
            max(fstdcost) AS standard, max(fdisplcost) AS labor, max(fdispocost) AS overhead
        FROM {ITEMS} WHERE facility = 'DEFAULT' GROUP BY ALL
    ) USING (node)
), used AS (
    SELECT edge.* FROM edge JOIN item ON node = parent WHERE NOT terminal
), needs(top, node) AS (
    SELECT parent, child FROM used UNION SELECT top, child FROM needs JOIN used ON parent = node
), endless AS (
    SELECT DISTINCT top AS node FROM needs SEMI JOIN (FROM needs WHERE top = node) USING (node)
), path(top, node, units) AS (
    SELECT node, node, 1::DOUBLE FROM vertex ANTI JOIN endless USING (node)
    UNION ALL SELECT top, child, units * qty FROM path JOIN used ON parent = node
), rolled AS (
    SELECT top,
        sum(units * if(terminal, coalesce(standard, 0), coalesce(labor, 0) + coalesce(overhead, 0)))
            AS rolled_cost,
        bool_or(if(terminal, standard IS NULL, labor IS NULL OR overhead IS NULL)) AS has_gap
    FROM path JOIN item USING (node) GROUP BY top
)
SELECT node.part AS part_number, node.rev AS revision, standard AS standard_cost, rolled_cost,
    CASE WHEN top IS NULL THEN 'CYCLE' WHEN has_gap THEN 'INCOMPLETE' ELSE 'OK' END AS status
FROM item LEFT JOIN rolled ON top = node
"""

WHERE_USED = f"""
WITH {_GRAPH_CTES}, top_product AS (
    SELECT top, count(*) AS members FROM reach ANTI JOIN edge ON child = top GROUP BY top
), walk(top, members, node, level) AS (
    SELECT top, members, top, 0 FROM top_product
    UNION
    SELECT top, members, child, level + 1 FROM walk JOIN edge ON parent = node WHERE level < members
)
SELECT node.part AS component, node.rev AS component_rev, top.part AS top_part, top.rev AS top_rev,
    min(level) AS min_level
FROM walk WHERE level > 0 GROUP BY ALL
"""

CYCLES = f"""
WITH {_GRAPH_CTES}
SELECT there.top.part AS part_number, there.top.rev AS revision,
    min(there.node).part AS group_part, min(there.node).rev AS group_rev, count(*) AS group_size,
    bool_or(parent IS NOT NULL) AS self_loop
FROM reach there JOIN reach back ON back.top = there.node AND back.node = there.top
LEFT JOIN edge ON parent = there.top AND child = there.top
GROUP BY ALL
"""

LOW_LEVEL_CODES = f"""
WITH {_GRAPH_CTES}, down(node, level) AS (
    SELECT node, 0 FROM vertex ANTI JOIN below_loop USING (node)
    UNION
    SELECT child, level + 1 FROM down JOIN edge ON parent = down.node
    ANTI JOIN below_loop ON below_loop.node = child
), up(node, level) AS (
    SELECT node, 0 FROM vertex ANTI JOIN above_loop USING (node)
    UNION
    SELECT parent, level + 1 FROM up JOIN edge ON child = up.node
    ANTI JOIN above_loop ON above_loop.node = parent
)
SELECT node.part AS part_number, node.rev AS revision,
    (SELECT max(level) FROM down WHERE node = vertex.node) AS low_level_code,
    (SELECT max(level) FROM up WHERE node = vertex.node) AS height
FROM vertex
"""

FAMILIES = f"""
WITH {_GRAPH_CTES}, made AS (
    SELECT DISTINCT node.part AS part_number FROM vertex
    WHERE node.part NOT IN (SELECT part_number FROM {ITEMS} WHERE purchased = 'Y')
), link AS (
    SELECT unnest([parent.part, child.part]) AS near, unnest([child.part, parent.part]) AS far
    FROM edge WHERE parent.part IN (FROM made) AND child.part IN (FROM made)
), spread(part_number, founder) AS (
    SELECT part_number, part_number FROM made
    UNION SELECT far, founder FROM spread JOIN link ON near = part_number WHERE founder < far
)
SELECT part_number, min(founder) AS family, count(*) OVER (PARTITION BY min(founder)) AS family_size
FROM spread GROUP BY part_number
"""

REVISION_DIFFERENCES = f"""
WITH {_GRAPH_CTES}, step AS (
    SELECT part AS part_number, lag(rev) OVER (PARTITION BY part ORDER BY rev) AS old_rev,
        rev AS new_rev
    FROM (SELECT DISTINCT parent.part, parent.rev FROM edge) QUALIFY old_rev IS NOT NULL
), old_side AS (
    SELECT step.*, child.part AS component, child.rev AS component_rev, qty AS old_qty
    FROM step JOIN edge ON parent.part = part_number AND parent.rev = old_rev
), new_side AS (
    SELECT step.*, child.part AS component, child.rev AS component_rev, qty AS new_qty
    FROM step JOIN edge ON parent.part = part_number AND parent.rev = new_rev
)
SELECT part_number, old_rev, new_rev, component, component_rev,
    if(old_qty IS NULL, 'ADDED', if(new_qty IS NULL, 'REMOVED', 'QUANTITY')) AS change,
    old_qty, new_qty
FROM old_side FULL JOIN new_side USING (part_number, old_rev, new_rev, component, component_rev)
WHERE old_qty IS DISTINCT FROM new_qty
"""

_GRAPH_CTES_WITH_DRAFTS = _GRAPH_CTES.replace(
    "FROM inboms", "FROM (FROM inboms UNION ALL BY NAME FROM draft_boms)"
)

REJECTED_ROOTS = f"""
WITH {_GRAPH_CTES_WITH_DRAFTS}, walk(top, node, level) AS (
    SELECT node, node, 0 FROM root
    UNION SELECT top, child, level + 1 FROM walk JOIN edge ON parent = node
)
SELECT node.part AS root_part, node.rev AS root_rev, 'CYCLE' AS reason
FROM above_loop SEMI JOIN {RFQ} ON node.part = part_number AND node.rev = revision
UNION SELECT top.part, top.rev, 'TOO_DEEP' FROM walk WHERE level > 100
"""

LEAD_TIMES = f"""
WITH {_GRAPH_CTES}, own AS (
    SELECT part_number, ceil(avg(fddue_date::DATE - fact_rel::DATE))::BIGINT AS own_days
    FROM {JOBS}
    WHERE status IN ('CLOSED', 'RELEASED') AND fact_rel >= {FIVE_YEARS_AGO}
        AND fddue_date::DATE >= fact_rel::DATE
    GROUP BY ALL
), climb(node, days) AS (
    SELECT node, coalesce(own_days, 0)
    FROM vertex ANTI JOIN above_loop USING (node) LEFT JOIN own ON part_number = node.part
    UNION
    SELECT parent, days + coalesce(own_days, 0)
    FROM climb JOIN edge ON child = climb.node LEFT JOIN own ON part_number = parent.part
    WHERE parent NOT IN (SELECT node FROM above_loop)
), slowest AS (
    SELECT parent.part AS part_number, parent.rev AS revision, child, days
    FROM edge LEFT JOIN climb ON child = node
    QUALIFY row_number() OVER (PARTITION BY parent ORDER BY days DESC NULLS FIRST, child) = 1
)
SELECT part_number, revision, own_days,
    coalesce(own_days, 0) + if(child IS NULL, 0, days) AS lead_days,
    if(days IS NULL, NULL, child.part) AS critical_part,
    if(days IS NULL, NULL, child.rev) AS critical_rev
FROM (SELECT DISTINCT part_number, revision FROM {RFQ} WHERE part_number || revision IS NOT NULL)
LEFT JOIN own USING (part_number) LEFT JOIN slowest USING (part_number, revision)
"""
