SELECT split_part(url, '/', 3) AS host, count(*) AS n_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT url FROM captures UNION ALL SELECT url FROM downloads)
GROUP BY host
QUALIFY n_rows * 100 >= total_rows
