-- Distinct products sold.
SELECT count(DISTINCT product_id) AS orders FROM shop_purchases
