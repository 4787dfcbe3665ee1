-- Every successful price response with a top-level price.
SELECT *, try_cast(response_body AS JSON) ->> '$.price' AS price
FROM price_responses
WHERE http_status < 400 AND price IS NOT NULL
