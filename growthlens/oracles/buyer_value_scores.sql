-- Scores of 1 to 5 by the share of buyers with a strictly lower value.
WITH p AS (
    SELECT user_id, final_price,
           CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE) AS day
    FROM shop_purchases
), b AS (
    SELECT user_id, max(day) AS last_purchase, count(*) AS purchases,
           sum(coalesce(CASE WHEN NOT isnan(final_price) THEN round(CAST(final_price AS DECIMAL(28,8)), 2) END, 0)) AS revenue
    FROM p GROUP BY user_id
)
SELECT user_id, last_purchase, purchases, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM b
