SELECT DISTINCT doc_id, feed, url,
    CASE WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'bad_status'
        WHEN feed IS NULL THEN 'no_feed'
        WHEN NOT coalesce(regexp_matches(body, '[^\s\p{Z}\x0B\x85]'), false) THEN 'empty_body'
        WHEN feed IN ('pmi', 'reservoirs') THEN if(json_valid(body), 'ok', 'bad_json')
        ELSE if(contains(lower(body), '</html>'), 'ok', 'cut_html')
    END AS verdict
FROM captures
