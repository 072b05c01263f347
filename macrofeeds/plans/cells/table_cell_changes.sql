WITH cells AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS turn
    FROM scraped_cells
), scrapes AS (
    SELECT *, lag(doc_id) OVER (PARTITION BY url ORDER BY turn) AS previous_doc_id
    FROM (SELECT DISTINCT url, fetched_at, doc_id, turn FROM cells)
), differences AS (
    SELECT url, turn, table_pos, section, row_pos, col_pos,
        CASE WHEN earlier.doc_id IS NULL THEN 'added' WHEN later.doc_id IS NULL THEN 'removed'
            WHEN earlier.text IS DISTINCT FROM later.text THEN 'changed' END AS change,
        earlier.text AS old_text, later.text AS new_text
    FROM cells later
    FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM cells) earlier
        USING (url, turn, table_pos, section, row_pos, col_pos)
)
SELECT url, fetched_at, doc_id, previous_doc_id, table_pos, section, row_pos, col_pos, change,
    old_text, new_text
FROM differences JOIN scrapes USING (url, turn)
WHERE turn > 1 AND change IS NOT NULL
