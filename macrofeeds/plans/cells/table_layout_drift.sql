WITH sightings AS (
    SELECT url, caption, fetched_at, doc_id, table_pos,
        count(DISTINCT row_pos) FILTER (section = 'body')::INT AS n_rows,
        coalesce(
            string_agg(coalesce(text, ''), '|' ORDER BY row_pos, col_pos) FILTER (section = 'head'),
            ''
        ) AS header
    FROM (SELECT DISTINCT * FROM scraped_cells WHERE caption IS NOT NULL)
    GROUP BY url, caption, fetched_at, doc_id, table_pos
    QUALIFY table_pos = min(table_pos) OVER (PARTITION BY url, caption, fetched_at, doc_id)
)
SELECT *, lag(table_pos) OVER w AS previous_table_pos, lag(n_rows) OVER w AS previous_n_rows,
    lag(header) OVER w AS previous_header
FROM sightings
WINDOW w AS (PARTITION BY url, caption ORDER BY fetched_at, doc_id)
QUALIFY table_pos <> previous_table_pos OR n_rows <> previous_n_rows OR header <> previous_header
