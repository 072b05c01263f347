SELECT url, release_date, topic, target_year, min(entry_id) AS entry_id,
    first(value_text ORDER BY entry_id) AS value_text, count(*) AS n_copies,
    count(DISTINCT value_text) + bool_or(value_text IS NULL)::INT > 1 AS conflict
FROM forecast_history
GROUP BY url, release_date, topic, target_year
