-- uses: search_items, priced_responses
SELECT job_name, vendor, run_at, count(*) AS requests,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_requests,
       count(*) FILTER (http_status < 400 AND found = 0) AS empty_responses, sum(found)::BIGINT AS records,
       CASE WHEN records = 0 THEN 'failed' WHEN min(found) = 0 THEN 'partial' ELSE 'ok' END AS status
FROM (
    SELECT 'search' AS job_name, vendor, run_at, http_status,
           (SELECT count(*) FROM search_items i WHERE i.response_id = r.response_id) AS found
    FROM search_responses r
    UNION ALL
    SELECT 'price', vendor, run_at, http_status,
           (SELECT count(*) FROM priced_responses p WHERE p.response_id = r.response_id)
    FROM price_responses r
)
GROUP BY 1, 2, 3
