-- The most frequent discount level(s).
WITH c AS (SELECT discount_pct, count(*) AS purchases FROM shop_purchases GROUP BY 1)
SELECT discount_pct, purchases, purchases * 100.0 / (SELECT count(*) FROM shop_purchases) AS share_pct
FROM c WHERE purchases = (SELECT max(purchases) FROM c)
