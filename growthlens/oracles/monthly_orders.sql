-- Distinct buyers per calendar month, years merged.
WITH shop AS (
    SELECT user_id, product_id, category, price, discount_pct, final_price, payment_method,
           CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE) AS purchase_date
    FROM shop_purchases
)
SELECT CAST(month(purchase_date) AS INTEGER) AS month, strftime(make_date(2000, month(purchase_date), 1), '%B') AS month_name,
       count(DISTINCT user_id) AS orders
FROM shop GROUP BY 1, 2 ORDER BY 1
