WITH levels AS (
    SELECT url, subsystem, entry_id, try_strptime(day_text, '%d/%m/%Y')::DATE AS day,
        try_cast(rtrim(level_text, '%') AS DECIMAL(5, 2)) AS level
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
        AND regexp_full_match(level_text, '\d{1,3}\.\d\d%')
    QUALIFY row_number() OVER (PARTITION BY url, subsystem, day ORDER BY entry_id) = 1
), observations AS (
    SELECT 'reservoirs' AS feed, url, subsystem AS series, day, level::DOUBLE AS value, 0 AS place
    FROM levels
    UNION ALL
    SELECT 'fiscal_forecasts', url, topic || '|' || target_year, release_date,
        try_cast(replace(replace(value_text, '.', ''), ',', '.') AS DOUBLE), -entry_id
    FROM forecast_history
    WHERE regexp_full_match(value_text, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
    UNION ALL
    SELECT 'pmi', url, 'actual', reading_day, actual, entry_id
    FROM pmi_history WHERE reading_day IS NOT NULL AND isfinite(actual)
), monthly AS (
    SELECT feed, url, series, date_trunc('month', day)::DATE AS month,
        last(value ORDER BY day, place) AS value, count(DISTINCT day)::INT AS n_days
    FROM observations GROUP BY ALL
)
SELECT m.*, a.value AS month_ago, b.value AS year_ago
FROM monthly m
LEFT JOIN monthly a ON (a.feed, a.url, a.series) = (m.feed, m.url, m.series)
    AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly b ON (b.feed, b.url, b.series) = (m.feed, m.url, m.series)
    AND b.month = m.month - INTERVAL 12 MONTH
