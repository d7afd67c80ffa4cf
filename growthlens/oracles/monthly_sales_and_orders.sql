-- Revenue and distinct buyers per calendar month, years merged.
WITH shop AS (
    SELECT user_id, product_id, category, price, discount_pct, final_price, payment_method,
           CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE) AS purchase_date,
           month(CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE)) AS month,
           price - final_price AS total_discounted
    FROM shop_purchases
)
SELECT CAST(month AS INTEGER) AS month, strftime(make_date(2000, CAST(month AS INTEGER), 1), '%B') AS month_name,
       CAST(coalesce(sum(TRY_CAST(final_price AS DECIMAL(28,8))), 0) AS DOUBLE) AS revenue,
       count(DISTINCT user_id) AS orders
FROM shop GROUP BY month ORDER BY month
