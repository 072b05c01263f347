WITH polled AS (
    SELECT url, last(feed ORDER BY fetched_at, doc_id) FILTER (feed IS NOT NULL) AS captured_feed,
        max(fetched_at) AS last_polled_at, max(fetched_at) FILTER (status = 200) AS last_answered_at
    FROM captures GROUP BY url
)
SELECT url, feed, captured_feed, last_polled_at, last_answered_at,
    CASE WHEN feed IS NULL THEN 'unlisted'
        WHEN last_polled_at IS NULL THEN 'never_polled'
        WHEN last_answered_at IS NULL THEN 'never_answered'
        WHEN captured_feed <> feed THEN 'other_feed'
        WHEN last_polled_at::DATE > watchlist.last_day THEN 'polled_after_end'
        ELSE 'ok'
    END AS verdict
FROM watchlist FULL JOIN polled USING (url)
