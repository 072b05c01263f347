WITH monthly AS (
    SELECT url, date_trunc('month', reading_day)::DATE AS month,
        last(actual ORDER BY reading_day, entry_id) AS value
    FROM pmi_history WHERE reading_day IS NOT NULL AND isfinite(actual)
    GROUP BY ALL
), phases AS (
    SELECT *,
        CASE WHEN value > 50 THEN 'expansion' WHEN value < 50 THEN 'contraction' ELSE 'flat' END
            AS phase,
        sign(lag(value) OVER w - 50) = sign(value - 50)
            AND lag(month) OVER w + INTERVAL 1 MONTH = month AS continues,
        lead(month) OVER w IS NULL AS is_last
    FROM monthly WINDOW w AS (PARTITION BY url ORDER BY month)
), spells AS (
    SELECT *, max(if(continues, NULL, month)) OVER (PARTITION BY url ORDER BY month) AS first_month
    FROM phases
)
SELECT url, first_month, max(month) AS last_month, phase, count(*)::INT AS n_months,
    arg_max(value, abs(value - 50)) AS extreme, bool_or(is_last) AS ongoing
FROM spells GROUP BY url, first_month, phase
