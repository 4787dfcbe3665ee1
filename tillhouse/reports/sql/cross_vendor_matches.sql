-- uses: silver_products
WITH titles AS (
    SELECT product_id, vendor, price, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS words
         FROM silver_products)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.vendor AS vendor_a, b.vendor AS vendor_b,
       a.price AS price_a, b.price AS price_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM titles a JOIN titles b ON a.word = b.word AND a.product_id < b.product_id AND a.vendor <> b.vendor
GROUP BY 1, 2, 3, 4, 5, 6, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
