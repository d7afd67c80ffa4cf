-- Count, mean, sample std, min, interpolated quartiles and max of the numeric purchase columns.
WITH shop AS (
    SELECT user_id, product_id, category, price, discount_pct, final_price, payment_method,
           CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE) AS purchase_date
    FROM shop_purchases
),
vals AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM shop
    UNION ALL SELECT 'discount_pct', CAST(discount_pct AS DOUBLE) FROM shop
    UNION ALL SELECT 'final_price', CAST(final_price AS DOUBLE) FROM shop
    UNION ALL SELECT 'month', CAST(month(purchase_date) AS DOUBLE) FROM shop
    UNION ALL SELECT 'purchase_date', CAST(purchase_date - DATE '1970-01-01' AS DOUBLE) FROM shop
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM vals GROUP BY column_name
