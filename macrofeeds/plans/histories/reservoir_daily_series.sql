WITH levels AS (
    SELECT url, subsystem, entry_id, try_strptime(day_text, '%d/%m/%Y')::DATE AS day,
        try_cast(rtrim(level_text, '%') AS DECIMAL(5, 2)) AS level
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
        AND regexp_full_match(level_text, '\d{1,3}\.\d\d%')
    QUALIFY row_number() OVER (PARTITION BY url, subsystem, day ORDER BY entry_id) = 1
), calendar AS (
    SELECT url, subsystem, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM levels GROUP BY url, subsystem
)
SELECT c.url, c.subsystem, c.day, l.level::DOUBLE AS level, (c.day - l.day)::INT AS age_days,
    avg(l.level) OVER (PARTITION BY c.url, c.subsystem ORDER BY c.day ROWS 29 PRECEDING) AS mean_30d
FROM calendar c ASOF JOIN levels l ON c.url = l.url AND c.subsystem = l.subsystem AND c.day >= l.day
