WITH answers AS (
    SELECT DISTINCT doc_id, url, fetched_at, json_extract(try_cast(body AS JSON), '$[*]') AS items
    FROM captures WHERE feed = 'reservoirs' AND status = 200
), records AS (
    SELECT doc_id, url, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
    FROM answers
), typed AS (
    SELECT doc_id, url, pos::INT AS pos,
        try_cast(regexp_extract(item ->> 'Data', '^\d{4}-\d\d-\d\d') AS DATE) AS day,
        CASE WHEN json_type(item, '$.Subsistema') = 'VARCHAR' THEN item ->> 'Subsistema' END
            AS subsystem,
        try_cast(regexp_extract(item ->> 'SubsistemaValorUtil',
            '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS level,
        CASE WHEN json_type(item, '$.Represa') = 'VARCHAR' THEN item ->> 'Represa' END AS dam,
        try_cast(regexp_extract(item ->> 'RepresaCota',
            '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS dam_level
    FROM records
), complete AS (
    SELECT t.doc_id, t.url, t.pos, opening.day, replace(lower(t.subsystem), ' ', '') AS subsystem,
        t.level
    FROM typed t JOIN typed opening ON opening.doc_id = t.doc_id AND opening.pos = 0
    WHERE t.pos IN (19, 7, 3, 1)
        AND opening.day IS NOT NULL AND t.subsystem IS NOT NULL AND t.level IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY t.doc_id) = 4
), picked AS (
    SELECT * FROM complete QUALIFY pos = min(pos) OVER (PARTITION BY doc_id, subsystem)
)
SELECT 'history' AS origin, entry_id AS source_id, url, day_text, subsystem, level_text
FROM reservoir_history
UNION ALL
SELECT 'capture', doc_id, url, strftime(day, '%d/%m/%Y'), subsystem, printf('%.2f%%', level)
FROM picked
