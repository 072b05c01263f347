WITH table_rows AS (
    SELECT doc_id, table_pos, min(caption) AS caption, count(*) FILTER (section = 'body') AS width,
        count(*) FILTER (
            section = 'body' AND NOT coalesce(regexp_matches(text, '[^\s\p{Z}\x0B\x85]'), false)
        ) AS blanks,
        max(width) OVER (PARTITION BY doc_id, table_pos) AS widest
    FROM (SELECT DISTINCT * FROM scraped_cells)
    GROUP BY doc_id, table_pos, row_pos
), described AS (
    SELECT doc_id, table_pos, min(caption) AS caption, count(*) FILTER (width > 0)::INT AS n_rows,
        max(width)::INT AS max_width,
        count(*) FILTER (width > 0 AND width < widest)::INT AS n_short_rows,
        sum(blanks)::INT AS n_blank_cells
    FROM table_rows GROUP BY doc_id, table_pos
)
SELECT *, caption IS NOT NULL AND table_pos = min(table_pos) OVER (PARTITION BY doc_id, caption)
    AS first_of_caption
FROM described
