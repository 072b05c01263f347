SELECT DISTINCT url, doc_id, fetched_at, table_pos, section, row_pos, col_pos, text
FROM scraped_cells
QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1
