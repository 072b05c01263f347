WITH answers AS (
    SELECT DISTINCT doc_id, url, fetched_at,
        json_extract(try_cast(body AS JSON), '$.attr[*]') AS items
    FROM captures WHERE feed = 'pmi' AND status = 200
), records AS (
    SELECT doc_id, url, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
    FROM answers
), listed AS (
    SELECT doc_id, url, fetched_at, pos,
        CASE WHEN json_type(item, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms((item ->> 'timestamp')::BIGINT)::DATE END AS reading_day,
        try_cast(regexp_extract(item ->> 'actual',
            '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS actual
    FROM records
), readings AS (
    SELECT * FROM listed WHERE reading_day IS NOT NULL AND actual IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY doc_id, reading_day)
), compared AS (
    SELECT *, actual <> lag(actual) OVER w AS revised
    FROM readings WINDOW w AS (PARTITION BY url, reading_day ORDER BY fetched_at, doc_id)
)
SELECT url, reading_day, count(*) AS n_captures,
    first(actual ORDER BY fetched_at, doc_id) AS first_actual, min(fetched_at) AS first_seen,
    last(actual ORDER BY fetched_at, doc_id) AS last_actual,
    count(*) FILTER (revised) AS n_revisions, max(fetched_at) FILTER (revised) AS last_revised
FROM compared GROUP BY url, reading_day
