-- Every object in the data array of a successful search response.
SELECT * FROM (
    SELECT response_id, run_at, vendor, unnest(json_extract(try_cast(response_body AS JSON), '$.data[*]')) AS item
    FROM search_responses
    WHERE http_status < 400
)
WHERE json_type(item) = 'OBJECT'
