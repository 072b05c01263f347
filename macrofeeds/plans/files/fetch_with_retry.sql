WITH recorded AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, download_id) AS turn
    FROM (SELECT DISTINCT * FROM downloads)
), requested AS (
    SELECT url, count(*) AS n_requests,
        if(url IN (SELECT url FROM recorded WHERE turn = 1 AND status = 200), 1, 2) AS turn
    FROM fetch_queue WHERE url IS NOT NULL GROUP BY url
)
SELECT url, n_requests, turn AS attempts, status,
    CASE WHEN status = 200 THEN octet_length(body) END AS n_bytes,
    CASE WHEN status = 200 THEN sha256(body) END AS sha256
FROM requested LEFT JOIN recorded USING (url, turn)
