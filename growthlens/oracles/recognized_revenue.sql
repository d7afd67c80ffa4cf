-- Every amount dealt out day by day, then added up per month.
WITH amounts AS (
    SELECT app_apple_id, CAST(event_date AS DATE) AS first_day, TRY_CAST(customer_price_usd AS DECIMAL(28,8)) AS usd,
           CASE WHEN TRY_CAST(customer_price_usd AS DECIMAL(28,8)) > 0 AND regexp_full_match(duration, '\d+ (Day|Week|Month|Year)s?')
                THEN CAST(CAST(event_date AS DATE) + CAST(duration AS INTERVAL) AS DATE) END AS period_end
    FROM subscriber_events
    WHERE TRY_CAST(customer_price_usd AS DECIMAL(28,8)) <> 0
), spans AS (
    SELECT app_apple_id, first_day, CAST(sum(usd) AS DOUBLE) AS usd,
           CASE WHEN period_end > first_day THEN period_end ELSE first_day + 1 END AS end_day
    FROM amounts GROUP BY ALL
), days AS (
    SELECT app_apple_id, first_day, CAST(first_day + CAST(n AS INTEGER) AS DATE) AS day, usd, usd / (end_day - first_day) AS part
    FROM (SELECT *, unnest(range(end_day - first_day)) AS n FROM spans)
), months AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, app_apple_id,
           coalesce(sum(usd) FILTER (day = first_day), 0) AS billed, sum(part) AS earned
    FROM days GROUP BY ALL
)
SELECT month, app_apple_id, billed, earned,
       sum(billed - earned) OVER (PARTITION BY app_apple_id ORDER BY month) AS deferred
FROM months
