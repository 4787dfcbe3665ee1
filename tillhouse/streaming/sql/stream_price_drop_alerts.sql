-- uses: price_change
SELECT vendor, vendor_product_id, observed_at, price, previous_price, -change_ratio AS drop_ratio
FROM price_change
WHERE price::DECIMAL(38, 2) * 10 <= previous_price::DECIMAL(38, 2) * 9
