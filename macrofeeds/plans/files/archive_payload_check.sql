WITH named AS (
    SELECT DISTINCT *, split_part(split_part(url, '?', 1), '/', -1) AS file_name,
        CASE WHEN contains(file_name, '.') THEN lower(split_part(file_name, '.', -1)) END AS kind
    FROM downloads WHERE status = 200
)
SELECT download_id, url, kind AS extension, octet_length(body) AS n_bytes,
    CASE WHEN coalesce(n_bytes, 0) = 0 THEN 'empty'
        WHEN content_length <> n_bytes THEN 'wrong_length'
        WHEN coalesce(kind, '') NOT IN ('xlsx', 'xls', 'pdf', 'png') THEN 'unknown_type'
        WHEN kind || ':' || left(hex(body), 8)
            IN ('xlsx:504B0304', 'xls:D0CF11E0', 'pdf:25504446', 'png:89504E47') THEN 'ok'
        ELSE 'wrong_signature'
    END AS verdict
FROM named
