WITH typed AS (
    SELECT *,
        try_strptime(regexp_extract(day_text, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS day,
        try_cast(regexp_extract(level_text, '^(\d{1,3}\.\d\d)%$', 1) AS DOUBLE) AS level,
        CASE WHEN coalesce(year(day), 0) = 0 THEN 'bad_day' WHEN level IS NULL THEN 'bad_level'
            ELSE 'good' END AS kind
    FROM reservoir_history
), compared AS (
    SELECT *, lag(level) OVER (PARTITION BY url, subsystem, day, kind ORDER BY entry_id) AS earlier
    FROM typed
)
SELECT url, subsystem, count(*) AS n_rows, count(*) FILTER (kind = 'bad_day') AS n_bad_days,
    count(*) FILTER (kind = 'bad_level') AS n_bad_levels,
    count(earlier) FILTER (kind = 'good') AS n_repeats,
    count(DISTINCT day) FILTER (kind = 'good') AS n_days,
    count(DISTINCT day) FILTER (kind = 'good' AND level <> earlier) AS n_conflicting_days,
    coalesce(max(day) FILTER (kind = 'good') - min(day) FILTER (kind = 'good') + 1 - n_days, 0)
        AS n_missing_days
FROM compared GROUP BY url, subsystem
