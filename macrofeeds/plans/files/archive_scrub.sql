-- What an undamaged archive of the current files gives.
WITH named AS (
  SELECT split_part(url, '/', 3) AS source, split_part(split_part(url, '?', 1), '/', -1) AS file_name,
    fetched_at, download_id, body
  FROM downloads WHERE status = 200 AND body IS NOT NULL
)
SELECT source, file_name, octet_length(body) AS n_bytes, sha256(body) AS sha256,
  NULL::VARCHAR AS flaw, 'intact' AS outcome
FROM named WHERE file_name <> ''
QUALIFY row_number() OVER (PARTITION BY source, file_name ORDER BY fetched_at DESC, download_id DESC) = 1
