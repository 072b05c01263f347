WITH answers AS (
    SELECT DISTINCT doc_id, feed, url, fetched_at, try_cast(body AS JSON) AS answer
    FROM captures WHERE feed IN ('pmi', 'reservoirs') AND status = 200
), records AS (
    SELECT * EXCLUDE (answer),
        unnest(if(feed = 'pmi', json_extract(answer, '$.attr[*]'), json_extract(answer, '$[*]')))
            AS item
    FROM answers
), members AS (
    SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM records WHERE json_type(item) = 'OBJECT'
)
SELECT feed, url, field,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS n_records, count(DISTINCT doc_id) AS n_captures,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY ALL
