WITH RECURSIVE served AS (
    SELECT DISTINCT url, sha256(body) AS digest
    FROM downloads WHERE status = 200 AND octet_length(body) > 0
), reachable AS (
    SELECT DISTINCT url, url AS other FROM served
    UNION
    SELECT reachable.url, there.url
    FROM reachable
    JOIN served here ON here.url = other
    JOIN served there ON there.digest = here.digest
)
SELECT reachable.url, min(other) AS group_url, count(DISTINCT other) AS n_urls,
    count(DISTINCT digest) AS n_contents
FROM reachable JOIN served ON served.url = other
GROUP BY reachable.url
