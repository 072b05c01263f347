WITH recorded AS (
    SELECT url, fetched_at::DATE AS day, doc_id, status,
        row_number() OVER (PARTITION BY url, fetched_at::DATE ORDER BY fetched_at, doc_id) AS turn
    FROM (SELECT DISTINCT doc_id, url, fetched_at, status FROM captures)
), due AS (
    SELECT url, feed, unnest(generate_series(
        first_day, coalesce(last_day, (SELECT max(day) FROM recorded)), INTERVAL 1 DAY))::DATE AS day
    FROM watchlist
), polls AS (
    SELECT due.*, if(opening.status = 200, 1, 2) AS turn
    FROM due LEFT JOIN (FROM recorded WHERE turn = 1) opening USING (url, day)
)
SELECT url, day, feed,
    CASE WHEN feed IN ('reservoirs', 'pmi') THEN 'application/json, text/javascript, */*; q=0.01'
        WHEN feed IN ('fiscal_forecasts', 'household_debt', 'proxy_rate')
        THEN 'text/html,application/xhtml+xml,application/xml;q=0.9,*/*;q=0.8' END AS accept,
    CASE WHEN feed IN ('reservoirs', 'pmi')
        THEN array_to_string(string_split(url, '/')[1:3], '/') || '/' END AS referer,
    turn AS attempts, doc_id, status
FROM polls LEFT JOIN recorded USING (url, day, turn)
