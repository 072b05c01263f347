WITH monthly AS (
    SELECT split_part(url, '/', 3) AS host, date_trunc('month', reading_day)::DATE AS month,
        regexp_replace(split_part(url, '/', -1), '\.json$', '') AS code,
        last(actual ORDER BY reading_day, entry_id) AS actual
    FROM pmi_history WHERE reading_day IS NOT NULL AND isfinite(actual)
    GROUP BY ALL
)
SELECT host, month,
    max(actual) FILTER (code = '829') AS pmi_industrial,
    max(actual) FILTER (code = '1062') AS pmi_servicos,
    max(actual) FILTER (code = '173') AS pmi_industrial_ism,
    max(actual) FILTER (code = '176') AS pmi_ism_nao_manufatura,
    max(actual) FILTER (code = '594') AS china_pmi_industrial,
    max(actual) FILTER (code = '831') AS china_pmi_nao_manufatura
FROM monthly WHERE code IN ('829', '1062', '173', '176', '594', '831')
GROUP BY host, month
