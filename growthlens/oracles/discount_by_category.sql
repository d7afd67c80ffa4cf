-- Total discount per category.
SELECT category, CAST(coalesce(sum(TRY_CAST(price AS DECIMAL(28,8)) - TRY_CAST(final_price AS DECIMAL(28,8))), 0) AS DOUBLE)
           AS total_discounted
FROM shop_purchases WHERE category IS NOT NULL GROUP BY category
