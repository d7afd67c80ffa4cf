-- Purchases and mean final price with and without a discount.
SELECT discount_pct > 0 AS discounted, count(*) AS purchases, avg(final_price) AS mean_final_price
FROM shop_purchases GROUP BY 1
