WITH stored AS (
    SELECT *, try_strptime(day_text, '%d/%m/%Y')::DATE AS day
    FROM reservoir_history
    WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND year(day) > 0
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url, subsystem, day_text)
), headings AS (
    SELECT url, subsystem, min(entry_id) AS place FROM stored GROUP BY url, subsystem
), dates AS (
    SELECT DISTINCT url, day_text, dense_rank() OVER (PARTITION BY url ORDER BY day) AS line_no
    FROM stored
), fields AS (
    SELECT url, 0 AS line_no, '' AS day_text, place, subsystem AS field FROM headings
    UNION ALL
    SELECT url, line_no, day_text, place, coalesce(level_text, '')
    FROM dates JOIN headings USING (url) LEFT JOIN stored USING (url, day_text, subsystem)
)
SELECT url, line_no::INT AS line_no,
    day_text || ';' || string_agg(
        if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', field),
        ';' ORDER BY place
    ) AS line
FROM fields GROUP BY url, line_no, day_text
