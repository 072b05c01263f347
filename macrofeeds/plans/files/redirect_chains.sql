WITH RECURSIVE answers AS (
    SELECT url, status, CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_to END AS onward
    FROM downloads
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) = 1
), walks AS (
    SELECT url, url AS reached, 0 AS steps FROM answers
    UNION ALL
    SELECT walks.url, onward, steps + 1
    FROM walks JOIN answers ON answers.url = reached
    WHERE onward IS NOT NULL AND steps <= 30
), ends AS (
    SELECT url, CASE WHEN max(steps) <= 30 THEN arg_max(reached, steps) END AS final_url,
        nullif(max(steps), 31) AS hops
    FROM walks GROUP BY url
)
SELECT ends.*, status AS final_status,
    CASE WHEN hops IS NULL THEN 'too_many' WHEN answers.url IS NULL THEN 'unknown'
        WHEN status = 200 THEN 'ok' ELSE 'failed' END AS outcome
FROM ends LEFT JOIN answers ON answers.url = final_url
