WITH polls AS (
    SELECT *, count(*) FILTER (status = 200) OVER w AS successes,
        lead(fetched_at) OVER w AS next_at, row_number() OVER w AS turn
    FROM (SELECT DISTINCT doc_id, url, fetched_at, status FROM captures)
    WINDOW w AS (PARTITION BY url ORDER BY fetched_at, doc_id)
)
SELECT url, first(doc_id ORDER BY turn) AS first_doc_id, min(fetched_at) AS started_at,
    first(status ORDER BY turn) AS first_status, count(*) AS n_failures,
    last(next_at ORDER BY turn) AS recovered_at,
    date_sub('second', started_at, recovered_at) AS seconds_down
FROM polls WHERE status IS DISTINCT FROM 200
GROUP BY url, successes
