-- Logarithmic split of each category's change in revenue since the month before.
WITH sold AS (
    SELECT month(strptime(replace(replace(purchase_date, '/', '-'), '.', '-'), '%d-%m-%Y')) AS month, user_id, category,
           CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(28,8)) END AS price,
           CAST(final_price AS DECIMAL(28,8)) AS paid
    FROM shop_purchases WHERE category IS NOT NULL AND final_price IS NOT NULL AND NOT isnan(final_price)
), months AS (SELECT month, count(DISTINCT user_id) AS buyers, count(*) AS sales FROM sold GROUP BY month),
f AS (
    SELECT s.month, category, max(buyers) AS buyers, max(sales) / max(buyers) AS frequency, count(*) / max(sales) AS mix,
           CAST(sum(price) AS DOUBLE) / count(*) AS price, CAST(sum(paid) AS DOUBLE) / CAST(sum(price) AS DOUBLE) AS discount,
           CAST(sum(paid) AS DOUBLE) AS paid
    FROM sold s JOIN months USING (month) GROUP BY s.month, category
), pairs AS (
    SELECT coalesce(a.month, b.month + 1) AS month, coalesce(a.category, b.category) AS category,
           coalesce(a.paid, 0) AS revenue, coalesce(b.paid, 0) AS previous_revenue,
           CASE WHEN a.paid = b.paid THEN a.paid
                WHEN a.paid > 0 AND b.paid > 0 AND a.price > 0 AND b.price > 0 THEN (a.paid - b.paid) / ln(a.paid / b.paid)
                END AS l, a, b
    FROM f a FULL JOIN f b ON a.month = b.month + 1 AND a.category = b.category
)
SELECT CAST(month AS INTEGER) AS month, category, revenue, previous_revenue, l * ln(a.buyers / b.buyers) AS buyers_effect,
       l * ln(a.frequency / b.frequency) AS frequency_effect, l * ln(a.mix / b.mix) AS mix_effect,
       l * ln(a.price / b.price) AS price_effect, l * ln(a.discount / b.discount) AS discount_effect
FROM pairs WHERE month BETWEEN 2 AND 12
