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
), headlines AS (
    SELECT *, fetched_at::DATE AS fetched_on FROM readings WHERE reading_day <= fetched_at::DATE
    QUALIFY reading_day = max(reading_day) OVER (PARTITION BY doc_id)
), calendar AS (
    SELECT url,
        unnest(generate_series(min(fetched_on), max(fetched_on), INTERVAL 1 DAY))::DATE AS as_of
    FROM headlines GROUP BY url
)
SELECT url, as_of, doc_id, reading_day, actual, (as_of - fetched_on)::INT AS age_days
FROM calendar JOIN headlines USING (url)
WHERE fetched_on <= as_of
QUALIFY row_number() OVER (PARTITION BY url, as_of ORDER BY fetched_at DESC, doc_id DESC) = 1
