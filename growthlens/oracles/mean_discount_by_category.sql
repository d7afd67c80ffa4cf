-- Mean discount per category with a normal-approximation 95% interval.
WITH d AS (SELECT category, price - final_price AS d FROM shop_purchases
           WHERE category IS NOT NULL AND price IS NOT NULL AND final_price IS NOT NULL)
SELECT category, avg(d) AS mean_discounted,
       avg(d) - CASE WHEN count(d) > 1 THEN 1.959964 * stddev_samp(d) / sqrt(count(d)) END AS ci_low,
       avg(d) + CASE WHEN count(d) > 1 THEN 1.959964 * stddev_samp(d) / sqrt(count(d)) END AS ci_high
FROM d GROUP BY category
