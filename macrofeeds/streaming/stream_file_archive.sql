WITH files AS (
    SELECT DISTINCT download_id, url, fetched_at, octet_length(body) AS n_bytes,
        sha256(body) AS sha256
    FROM downloads WHERE status = 200 AND body IS NOT NULL
)
SELECT sha256, n_bytes, count(*) AS n_downloads, count(DISTINCT url) AS n_urls,
    min(fetched_at) AS first_seen, first(url ORDER BY fetched_at, download_id) AS first_url
FROM files GROUP BY sha256, n_bytes
