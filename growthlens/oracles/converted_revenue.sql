-- Monthly revenue per country and currency, converted with the latest USD rate up to the end of each event day.
WITH subs AS (
    SELECT country, customer_currency, CAST(event_date AS DATE) AS event_date,
           CASE WHEN NOT isnan(customer_price) THEN customer_price END AS customer_price,
           CASE WHEN NOT isnan(customer_price_usd) THEN customer_price_usd END AS customer_price_usd
    FROM subscriber_events
),
usable AS (
    SELECT response_id, body FROM fx_responses
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
      AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.quotes') = 'OBJECT' END
),
rates AS (
    SELECT response_id, e.key AS currency, e.value AS rate,
           coalesce(json_extract_string(body, '$.source'), 'USD') AS base,
           make_timestamp(CAST(json_extract_string(body, '$.timestamp') AS BIGINT) * 1000000) AS date
    FROM (SELECT *, unnest(map_entries(CAST(json_extract(body, '$.quotes') AS MAP(VARCHAR, DOUBLE)))) AS e
          FROM usable)
),
usd AS (
    SELECT substr(currency, 4) AS target, date, arg_max(rate, response_id) AS rate
    FROM rates WHERE base = 'USD' AND date IS NOT NULL AND starts_with(currency, 'USD')
    GROUP BY 1, 2
),
priced AS (
    SELECT s.*, CASE WHEN s.customer_currency = 'USD' THEN 1.0 ELSE u.rate END AS fx
    FROM subs s ASOF LEFT JOIN usd u
      ON s.customer_currency = u.target AND CAST(s.event_date + 1 AS TIMESTAMP) > u.date
)
SELECT country, customer_currency, CAST(date_trunc('month', event_date) AS DATE) AS month,
       count(customer_price) AS events,
       CAST(sum(TRY_CAST(customer_price AS DECIMAL(28,8))) AS DOUBLE) AS local_revenue,
       sum(CASE WHEN fx IS NOT NULL THEN customer_price / fx END) AS converted_usd,
       count(CASE WHEN customer_price IS NOT NULL AND fx IS NULL THEN 1 END) AS unconverted,
       CAST(sum(TRY_CAST(customer_price_usd AS DECIMAL(28,8))) AS DOUBLE) AS reported_usd
FROM priced
GROUP BY 1, 2, 3
