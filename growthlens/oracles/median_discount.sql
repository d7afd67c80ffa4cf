-- Exact median discount.
SELECT CAST(median(discount_pct) AS DOUBLE) AS median_discount FROM shop_purchases
