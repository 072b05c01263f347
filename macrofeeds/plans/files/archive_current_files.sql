WITH files AS (
    SELECT DISTINCT download_id, url, fetched_at, octet_length(body) AS n_bytes,
        sha256(body) AS sha256
    FROM downloads WHERE status = 200 AND body IS NOT NULL
), named AS (
    SELECT split_part(url, '/', 3) AS host,
        split_part(split_part(url, '?', 1), '/', -1) AS file_name, *
    FROM files
)
SELECT *, count(*) OVER w AS n_writes, count(DISTINCT sha256) OVER w AS n_contents
FROM named WHERE file_name <> ''
WINDOW w AS (PARTITION BY host, file_name)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, download_id DESC) = 1
