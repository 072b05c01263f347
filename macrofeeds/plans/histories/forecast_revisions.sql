WITH first_stored AS (
    SELECT * FROM forecast_history
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url, release_date, topic, target_year)
), forecasts AS (
    SELECT *, try_cast(replace(replace(value_text, '.', ''), ',', '.') AS DOUBLE) AS value
    FROM first_stored
    WHERE regexp_full_match(value_text, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
)
SELECT url, topic, target_year, release_date, (row_number() OVER w)::INT AS release_no, value,
    lag(release_date) OVER w AS previous_date, value - lag(value) OVER w AS revision,
    value - first_value(value) OVER w AS drift
FROM forecasts
WINDOW w AS (PARTITION BY url, topic, target_year ORDER BY release_date)
