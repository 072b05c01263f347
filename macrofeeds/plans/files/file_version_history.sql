WITH files AS (
    SELECT DISTINCT download_id, url, fetched_at, octet_length(body) AS n_bytes,
        sha256(body) AS sha256
    FROM downloads WHERE status = 200 AND body IS NOT NULL
), marked AS (
    SELECT *, sha256 IS DISTINCT FROM lag(sha256) OVER w AS is_new
    FROM files WINDOW w AS (PARTITION BY url ORDER BY fetched_at, download_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY url ORDER BY fetched_at, download_id) AS n
    FROM marked
)
SELECT url, n::INT AS version, sha256, n_bytes, count(*) AS n_downloads,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY n) AS valid_to
FROM numbered GROUP BY url, n, sha256, n_bytes
