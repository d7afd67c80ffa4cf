-- Each country's share of all 2023 commission.
WITH subs AS (
    SELECT subs_id, CAST(event_date AS DATE) AS event_date, country, customer_currency,
           subscription_offer_type, subscription_offer_duration, status, event_type,
           CASE WHEN NOT isnan(customer_price) THEN customer_price END AS customer_price,
           CASE WHEN NOT isnan(customer_price_usd) THEN customer_price_usd END AS customer_price_usd,
           CAST(round(CASE WHEN NOT isnan(developer_proceeds_usd) THEN developer_proceeds_usd END) AS INTEGER)
               AS developer_proceeds_usd
    FROM subscriber_events
),
groups AS (
    SELECT country, customer_currency,
           sum(TRY_CAST(customer_price_usd AS DECIMAL(28,8))) - sum(developer_proceeds_usd) AS c
    FROM subs
    WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND event_type <> 'Refund'
    GROUP BY ALL
),
per AS (SELECT country, sum(c) AS total_commission FROM groups GROUP BY country),
t AS (SELECT sum(c) AS total FROM groups)
SELECT country, CAST(total_commission AS DOUBLE) AS total_commission,
       CAST(total_commission AS DOUBLE) * 100 / nullif(CAST(t.total AS DOUBLE), 0) AS percentage_of_total
FROM per, t
ORDER BY percentage_of_total DESC NULLS LAST
