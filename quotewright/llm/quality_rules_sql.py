"""DuckDB SQL reference implementation of the default quality rules."""

from quotewright.llm.quality_rules import STOP_WORDS

_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

RULE_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, if(count(*) OVER ahead = 5, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), counted AS (
    SELECT *, count(run) OVER (PARTITION BY row_no, run) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS covered
    FROM counted
), by_word AS (
    SELECT row_no, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (covered) AS n_repeat_words,
        count(*) FILTER (word IN ({_STOP_WORDS})) AS n_stop_words
    FROM docs LEFT JOIN marked USING (row_no)
    GROUP BY row_no
), judged AS (
    SELECT doc_id, n_words, word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 10, 'too_short', NULL),
            if(5 * n_repeat_words > n_words, 'repeated_passages', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(5 * length(regexp_replace(body, '[\pL\pM\x20\x09-\x0D]', '', 'g')) > 2 * word_chars,
                'few_letters', NULL),
            if(2 * len(regexp_extract_all(body, '\p{{Lu}}')) > word_chars, 'shouting', NULL),
            if(n_words >= 50 AND 20 * n_stop_words < n_words, 'few_stop_words', NULL),
            if(10 * n_dup_lines > 3 * len(lines), 'repeated_lines', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪] ')])
                > 9 * len(lines), 'bullet_lines', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')])
                > 3 * len(lines), 'ellipsis_lines', NULL)
        ) AS failed_rules
    FROM docs JOIN by_word USING (row_no)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
"""
