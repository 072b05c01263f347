WITH levels AS (
    SELECT url, subsystem, entry_id, try_strptime(day_text, '%d/%m/%Y')::DATE AS day,
        try_cast(rtrim(level_text, '%') AS DECIMAL(5, 2)) AS level
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
        AND regexp_full_match(level_text, '\d{1,3}\.\d\d%')
    QUALIFY row_number() OVER (PARTITION BY url, subsystem, day ORDER BY entry_id) = 1
), ends AS (
    SELECT url, subsystem, min(day) AS began, arg_min(level, day) AS opening, max(day) AS ended,
        arg_max(level, day) AS closing
    FROM levels GROUP BY url, subsystem
)
SELECT a.url, a.subsystem AS old_name, b.subsystem AS new_name, a.ended AS last_day,
    b.began AS first_day, (b.opening - a.closing)::DOUBLE AS level_step
FROM ends a JOIN ends b ON a.url = b.url AND b.began - a.ended BETWEEN -14 AND 14
WHERE b.began > a.began AND b.ended > a.ended AND abs(level_step) <= 10
QUALIFY count(*) OVER (PARTITION BY a.url, a.subsystem ORDER BY abs(level_step)) = 1
    AND count(*) OVER (PARTITION BY a.url, b.subsystem ORDER BY abs(level_step)) = 1
