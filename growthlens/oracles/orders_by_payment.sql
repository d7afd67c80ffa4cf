-- Distinct products per payment method and share of the summed counts.
WITH g AS (SELECT payment_method, count(DISTINCT product_id) AS orders FROM shop_purchases
           WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT payment_method, orders, orders * 100.0 / sum(orders) OVER () AS share_pct FROM g
