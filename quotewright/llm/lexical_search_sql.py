"""DuckDB reference query for lexical search that scores every document against every query."""

_TERMS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

BEST_DOCUMENTS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TERMS} AS terms, len(terms) AS n
    FROM documents
), corpus AS (
    SELECT count(*) AS documents, sum(n) AS all_terms FROM docs WHERE n > 0
), uses AS MATERIALIZED (
    SELECT row_no, doc_id, n, term, count(*) AS tf
    FROM (SELECT row_no, doc_id, n, unnest(terms) AS term FROM docs)
    GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, corpus
    GROUP BY term, documents
), asked AS (
    SELECT DISTINCT item_id, term FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark)
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf
        // (1000 * tf + 8 * (10 + 90 * n * documents // all_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN uses USING (term), corpus
    GROUP BY item_id, row_no, doc_id
)
SELECT item_id::BIGINT AS item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
