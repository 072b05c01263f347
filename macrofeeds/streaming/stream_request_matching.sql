SELECT request_id, q.url, queued_at, download_id,
    date_sub('second', queued_at, fetched_at)::INT AS wait_seconds
FROM fetch_queue q
LEFT JOIN (SELECT download_id, url, fetched_at FROM downloads WHERE status = 200) d
    ON d.url = q.url AND fetched_at BETWEEN queued_at AND queued_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, download_id) = 1
