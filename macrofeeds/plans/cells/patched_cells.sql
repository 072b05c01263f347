WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), latest AS (
    SELECT * FROM cell_patches
    QUALIFY row_number() OVER (
        PARTITION BY url, table_pos, row_pos, col_pos ORDER BY entered_at DESC, patch_id DESC
    ) = 1
)
SELECT doc_id, table_pos, row_pos, col_pos, coalesce(new_text, text) AS text,
    new_text IS NOT NULL AS patched
FROM body LEFT JOIN latest USING (url, table_pos, row_pos, col_pos)
