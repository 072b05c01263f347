WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), marked AS (
    SELECT *, coalesce(regexp_matches(text, '[^\s\p{Z}\x0B\x85]'), false) AS kept,
        last_value(CASE WHEN kept THEN text END IGNORE NULLS)
            OVER (PARTITION BY doc_id, table_pos, col_pos ORDER BY row_pos) AS above
    FROM body
)
SELECT doc_id, table_pos, row_pos, col_pos,
    CASE WHEN kept OR col_pos = 0 THEN above ELSE '0' END AS text,
    CASE WHEN kept THEN 'kept' WHEN col_pos <> 0 THEN 'zero' WHEN above IS NULL THEN 'open'
        ELSE 'carried' END AS fill
FROM marked
