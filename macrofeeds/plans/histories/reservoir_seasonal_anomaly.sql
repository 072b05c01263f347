WITH levels AS (
    SELECT url, subsystem, entry_id, try_strptime(day_text, '%d/%m/%Y')::DATE AS day,
        try_cast(rtrim(level_text, '%') AS DECIMAL(5, 2)) AS level
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
        AND regexp_full_match(level_text, '\d{1,3}\.\d\d%')
    QUALIFY row_number() OVER (PARTITION BY url, subsystem, day ORDER BY entry_id) = 1
), monthly AS (
    SELECT url, subsystem, date_trunc('month', day)::DATE AS month, count(*)::INT AS n_days,
        avg(level) AS mean_level, min(level)::DOUBLE AS min_level
    FROM levels GROUP BY ALL
)
SELECT m.*, count(e.month)::INT AS n_years, avg(e.mean_level) AS normal_level,
    m.min_level < min(e.min_level) AS record_low
FROM monthly m
LEFT JOIN monthly e ON e.url = m.url AND e.subsystem = m.subsystem
    AND month(e.month) = month(m.month) AND e.month < m.month
GROUP BY m.url, m.subsystem, m.month, m.n_days, m.mean_level, m.min_level
