WITH first_stored AS (
    SELECT * FROM forecast_history
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url, release_date, topic, target_year)
), forecasts AS (
    SELECT *, try_cast(replace(replace(value_text, '.', ''), ',', '.') AS DOUBLE) AS value
    FROM first_stored
    WHERE regexp_full_match(value_text, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
), ages AS (
    SELECT *, release_date + unnest(range(91))::INT AS month_end FROM forecasts
), standing AS (
    SELECT topic, target_year, month_end, arg_max(value, release_date) AS value
    FROM ages WHERE month_end = last_day(month_end)
    GROUP BY url, topic, target_year, month_end
)
SELECT topic, target_year, month_end, count(*) AS n_sources, min(value) AS low,
    median(value) AS median, max(value) AS high
FROM standing GROUP BY topic, target_year, month_end
