WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), headers AS (
    SELECT DISTINCT doc_id, table_pos, col_pos,
        coalesce(nullif(replace(lower(text), ' ', ''), ''), '_c' || col_pos) AS field
    FROM scraped_cells WHERE section = 'head' AND row_pos = 0
)
SELECT doc_id, table_pos, row_pos, field, col_pos, text
FROM body JOIN headers USING (doc_id, table_pos, col_pos)
QUALIFY col_pos = max(col_pos) OVER (PARTITION BY doc_id, table_pos, row_pos, field)
