WITH watched AS (
    SELECT url, feed, first_day,
        coalesce(last_day, (SELECT max(fetched_at)::DATE FROM captures)) AS final_day
    FROM watchlist
), due AS (
    SELECT url, feed, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS day
    FROM watched
), missed AS (
    SELECT due.url, due.feed, day, count(DISTINCT doc_id) AS n_failed,
        day - (row_number() OVER (PARTITION BY due.url ORDER BY day))::INT AS stretch
    FROM due LEFT JOIN captures ON captures.url = due.url AND fetched_at::DATE = day
    GROUP BY due.url, due.feed, day
    HAVING count(*) FILTER (status = 200) = 0
)
SELECT url, feed, min(day) AS from_day, max(day) AS to_day, count(*)::INT AS n_days,
    sum(n_failed)::BIGINT AS n_failed
FROM missed GROUP BY url, feed, stretch
