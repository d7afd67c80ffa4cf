-- Revenue and share per category.
WITH g AS (SELECT category, coalesce(sum(TRY_CAST(final_price AS DECIMAL(28,8))), 0) AS revenue
           FROM shop_purchases WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) * 100 / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS share_pct
FROM g
