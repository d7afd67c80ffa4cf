-- Total discount and its share of list price.
SELECT CAST(sum(CASE WHEN price IS NOT NULL AND final_price IS NOT NULL
                     THEN TRY_CAST(price AS DECIMAL(28,8)) - TRY_CAST(final_price AS DECIMAL(28,8)) END) AS DOUBLE) AS total_discounted,
       CAST(sum(CASE WHEN price IS NOT NULL AND final_price IS NOT NULL
                     THEN TRY_CAST(price AS DECIMAL(28,8)) - TRY_CAST(final_price AS DECIMAL(28,8)) END) AS DOUBLE) * 100
           / nullif(CAST(sum(TRY_CAST(price AS DECIMAL(28,8))) AS DOUBLE), 0) AS percent_discounted
FROM shop_purchases
