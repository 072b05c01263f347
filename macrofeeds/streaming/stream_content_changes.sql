WITH timely AS (
    SELECT DISTINCT url, doc_id, fetched_at, sha256(body) AS sha256
    FROM captures WHERE status = 200 AND regexp_matches(body, '[^\s\p{Z}\x0B\x85]')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url ORDER BY doc_id)
), changes AS (
    SELECT *, lag(sha256) OVER (PARTITION BY url ORDER BY doc_id) AS previous_sha256
    FROM timely QUALIFY sha256 IS DISTINCT FROM previous_sha256
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY doc_id))::INT AS change_no, doc_id,
    fetched_at, sha256, previous_sha256
FROM changes
