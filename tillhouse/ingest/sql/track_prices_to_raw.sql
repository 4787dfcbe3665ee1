-- uses: priced_responses
SELECT strftime(run_at, '%Y-%m-%dT%H%M%SZ') AS run_stamp, strftime(run_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS observed_at,
       nullif(vendor, '') AS vendor, nullif(vendor_product_id, '') AS vendor_product_id, nullif(price, '') AS price
FROM priced_responses
