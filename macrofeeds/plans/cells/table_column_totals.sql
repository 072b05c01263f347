WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), counts AS (
    SELECT *, regexp_replace(text, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS v,
        CASE WHEN regexp_full_match(v, '-?(\d{1,15}|\d{1,3}(\.\d{3}){1,4})')
            THEN replace(v, '.', '')::BIGINT END AS n
    FROM body WHERE col_pos >= 1
)
SELECT doc_id, table_pos, col_pos, count(n)::INT AS n_counts, (count(*) - count(n))::INT AS n_bad,
    CASE WHEN n_bad = 0 THEN sum(n)::BIGINT END AS total
FROM counts GROUP BY doc_id, table_pos, col_pos HAVING count(n) > 0
