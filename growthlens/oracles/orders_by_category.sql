-- Distinct products per category.
SELECT category, count(DISTINCT product_id) AS orders FROM shop_purchases WHERE category IS NOT NULL GROUP BY category
