WITH newest AS (
    SELECT DISTINCT * FROM scraped_cells
    QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1
), latest AS (
    SELECT *, 'body' AS section FROM cell_patches
    QUALIFY row_number() OVER (
        PARTITION BY url, table_pos, row_pos, col_pos ORDER BY entered_at DESC, patch_id DESC
    ) = 1
)
SELECT patch_id, url, table_pos, row_pos, col_pos, new_text, text AS scraped_text,
    CASE WHEN doc_id IS NULL THEN 'orphaned' WHEN text = new_text THEN 'redundant'
        ELSE 'effective' END AS verdict
FROM latest LEFT JOIN newest USING (url, table_pos, section, row_pos, col_pos)
WHERE new_text IS NOT NULL
