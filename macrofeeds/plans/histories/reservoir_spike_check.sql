WITH levels AS (
    SELECT url, subsystem, entry_id, try_strptime(day_text, '%d/%m/%Y')::DATE AS day,
        try_cast(rtrim(level_text, '%') AS DECIMAL(5, 2)) AS level
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
        AND regexp_full_match(level_text, '\d{1,3}\.\d\d%')
    QUALIFY row_number() OVER (PARTITION BY url, subsystem, day ORDER BY entry_id) = 1
)
SELECT l.url, l.subsystem, l.day, l.entry_id, l.level::DOUBLE AS level,
    count(*)::INT AS n_neighbours, median((n.level * 100)::INT) / 100 AS median_level
FROM levels l
JOIN levels n ON n.url = l.url AND n.subsystem = l.subsystem AND abs(n.day - l.day) BETWEEN 1 AND 7
GROUP BY l.url, l.subsystem, l.day, l.entry_id, l.level
HAVING count(*) >= 3 AND abs((l.level * 100)::INT - median((n.level * 100)::INT)) > 1000
