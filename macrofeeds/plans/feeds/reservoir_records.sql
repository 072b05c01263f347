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
)
SELECT * FROM typed
