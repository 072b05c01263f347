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
), captured AS (
    SELECT url, reading_day, last(actual ORDER BY fetched_at, doc_id) AS new_value
    FROM readings GROUP BY url, reading_day
), stored AS (
    SELECT url, reading_day, last(actual ORDER BY entry_id) AS old_value, true AS was_stored
    FROM pmi_history WHERE reading_day IS NOT NULL GROUP BY url, reading_day
)
SELECT url, reading_day, coalesce(new_value, old_value) AS actual,
    CASE WHEN was_stored IS NULL THEN 'inserted'
        WHEN actual IS DISTINCT FROM old_value THEN 'updated' ELSE 'kept' END AS change
FROM stored FULL JOIN captured USING (url, reading_day)
