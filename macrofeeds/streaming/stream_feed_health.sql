SELECT coalesce(feed, 'unknown') AS feed, fetched_at::DATE AS day, count(*) AS n_captures,
    count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status IS NULL) AS n_no_response,
    count(*) FILTER (status <> 200) AS n_bad_status,
    coalesce(sum(strlen(body)) FILTER (status = 200), 0)::BIGINT AS n_bytes,
    max(fetched_at) FILTER (status = 200) AS last_ok_at
FROM (SELECT DISTINCT * FROM captures)
GROUP BY ALL
