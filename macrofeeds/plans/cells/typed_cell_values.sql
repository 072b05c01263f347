WITH body AS (
    SELECT DISTINCT * FROM scraped_cells WHERE section = 'body'
), unmarked AS (
    SELECT *, regexp_replace(replace(text, '*', ''), '[\s\p{Z}\x0B\x85]+$', '') AS revisions
    FROM body
), readings AS (
    SELECT *, regexp_replace(split_part(revisions, chr(10), -1), '^[\s\p{Z}\x0B\x85]+', '') AS v,
        CASE WHEN regexp_full_match(v, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?%?')
            THEN try_cast(replace(replace(rtrim(v, '%'), '.', ''), ',', '.') AS DOUBLE)
        END AS number,
        try_strptime(regexp_extract(v, '\d\d?/\d\d?/\d{4}'), '%d/%m/%Y')::DATE AS dated,
        make_date(
            try_cast(regexp_extract(v, '^[^ ]+ de ([1-9]\d{3})$', 1) AS INT),
            list_position(
                ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
                    'Setembro', 'Outubro', 'Novembro', 'Dezembro'],
                split_part(v, ' ', 1)
            ),
            1
        ) AS named
    FROM unmarked
)
SELECT doc_id, table_pos, row_pos, col_pos,
    CASE WHEN coalesce(v, '') = '' THEN 'blank'
        WHEN number IS NOT NULL THEN if(ends_with(v, '%'), 'percent', 'number')
        WHEN dated IS NOT NULL THEN 'date' WHEN named IS NOT NULL THEN 'month' ELSE 'text'
    END AS kind,
    number, coalesce(dated, named) AS day
FROM readings
