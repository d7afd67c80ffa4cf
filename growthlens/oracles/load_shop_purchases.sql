-- Purchases with day-first dates, month number and name, and discount amount.
WITH shop AS (
    SELECT user_id, product_id, category, price, discount_pct, final_price, payment_method,
           CAST(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y') AS DATE) AS purchase_date
    FROM shop_purchases
)
SELECT user_id, product_id, category, price, discount_pct, final_price, payment_method, purchase_date,
       CAST(month(purchase_date) AS INTEGER) AS month, strftime(purchase_date, '%B') AS month_name,
       price - final_price AS total_discounted
FROM shop
