WITH answers AS (
    SELECT DISTINCT doc_id, url, fetched_at,
        json_extract(try_cast(body AS JSON), '$.attr[*]') AS items
    FROM captures WHERE feed = 'pmi' AND status = 200
), records AS (
    SELECT doc_id, url, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
    FROM answers
), listed AS (
    SELECT doc_id, url, fetched_at, pos,
        CASE WHEN json_type(item, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms((item ->> 'timestamp')::BIGINT)::DATE END AS reading_day,
        try_cast(regexp_extract(item ->> 'actual',
            '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS actual
    FROM records
)
SELECT doc_id, url, pos::INT AS pos,
    CASE regexp_replace(split_part(url, '/', -1), '\.json$', '')
        WHEN '829' THEN 'pmi_industrial'
        WHEN '1062' THEN 'pmi_servicos'
        WHEN '173' THEN 'pmi_industrial_ism'
        WHEN '176' THEN 'pmi_ism_nao_manufatura'
        WHEN '594' THEN 'china_pmi_industrial'
        WHEN '831' THEN 'china_pmi_nao_manufatura'
        ELSE 'tipo_pmi_desconhecido'
    END AS series,
    reading_day AS day, actual
FROM listed
