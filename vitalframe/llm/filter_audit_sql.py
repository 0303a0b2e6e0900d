"""DuckDB SQL restating the filter audit by applying every order of filters to every document."""

TEXT_FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), described AS (
    SELECT doc_id, part, [
        len(words) < 50,
        100 * len(list_distinct(words)) < 65 * len(words),
        100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 5 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)] AS fails
    FROM words
), labelled AS (
    SELECT d.*, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM described d LEFT JOIN labels l ON l.doc_id = d.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, substr(filter_order, step::INT, 1) AS filter, instr('ABCDE', substr(filter_order, step::INT, 1)) AS number
    FROM orders, range(1, 6) AS r(step)
), applied AS (
    SELECT part, filter_order, step, filter, fails[number] AS fail, good, toxic,
           list_bool_or(list_transform(range(1, step), lambda s: fails[instr('ABCDE', substr(filter_order, s::INT, 1))])) AS gone,
           len(list_filter(fails, lambda f: f)) = 1 AS once
    FROM labelled, steps
), totals AS (
    SELECT part, filter_order, step, filter,
           count(*) FILTER (NOT coalesce(gone, false) AND NOT fail) AS kept,
           count(*) FILTER (NOT coalesce(gone, false) AND fail) AS removed,
           count(*) FILTER (coalesce(gone, false) AND fail) AS redundant,
           count(*) FILTER (fail AND once) AS unique_fails,
           count(*) FILTER (NOT coalesce(gone, false) AND fail AND good) AS good_lost,
           count(*) FILTER (NOT coalesce(gone, false) AND fail AND toxic) AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM totals
"""
