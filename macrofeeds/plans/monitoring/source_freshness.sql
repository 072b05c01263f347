WITH polls AS (
    SELECT DISTINCT *,
        status = 200 AND coalesce(regexp_matches(body, '[^\s\p{Z}\x0B\x85]'), false) AS good
    FROM captures
), compared AS (
    SELECT *, lag(body) OVER (PARTITION BY url, good ORDER BY fetched_at, doc_id) AS earlier
    FROM polls
)
SELECT url, count(*) AS n_captures, count(*) FILTER (good) AS n_good,
    count(*) FILTER (good AND body <> earlier) AS n_changes,
    max(fetched_at) FILTER (good) AS last_good_at,
    max(fetched_at) FILTER (good AND body IS DISTINCT FROM earlier) AS unchanged_since,
    ((SELECT max(fetched_at)::DATE FROM captures) - unchanged_since::DATE)::INT AS stale_days
FROM compared GROUP BY url
