-- Distinct products per category at the 50% discount level.
SELECT category, count(DISTINCT product_id) AS orders FROM shop_purchases
WHERE discount_pct = 50 AND category IS NOT NULL GROUP BY category
