WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), split AS (
    SELECT doc_id, table_pos, row_pos,
        list_filter(
            flatten(list(string_split(coalesce(text, ''), chr(10)) ORDER BY col_pos)),
            lambda piece: piece <> ''
        ) AS pieces
    FROM body GROUP BY doc_id, table_pos, row_pos
)
SELECT doc_id, table_pos,
    (row_number() OVER (PARTITION BY doc_id, table_pos ORDER BY row_pos) - 1)::INT AS pos,
    row_pos, len(pieces)::INT AS n_tokens,
    list_resize(pieces, max(len(pieces)) OVER (PARTITION BY doc_id, table_pos), '') AS tokens
FROM split WHERE len(pieces) > 0
