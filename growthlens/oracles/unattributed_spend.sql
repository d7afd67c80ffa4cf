-- IOS spend on (country, day) pairs without a 7-day offer.
WITH ads AS (
    SELECT CASE WHEN country IN ('', 'NaN') THEN NULL ELSE country END AS country,
           CASE WHEN platform IN ('', 'NaN') THEN NULL ELSE platform END AS platform,
           coalesce(
               CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(date, '%m/%d/%Y') AS DATE),
               CAST(try_strptime(date, '%d/%m/%Y') AS DATE),
               CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) AS date,
           CASE WHEN NOT isnan(spend_usd) THEN spend_usd END AS spend_usd,
           CASE WHEN NOT isnan(clicks) THEN clicks END AS clicks,
           CASE WHEN NOT isnan(impressions) THEN impressions END AS impressions
    FROM ad_spend
),
attributed AS (SELECT DISTINCT country, CAST(event_date AS DATE) AS date FROM subscriber_events
               WHERE subscription_offer_duration = '7 Days'),
rows AS (
    SELECT a.*, (x.country IS NULL) AS free
    FROM ads a LEFT JOIN attributed x ON a.country = x.country AND a.date = x.date
    WHERE a.platform = 'IOS'
)
SELECT country,
       count(DISTINCT CASE WHEN free THEN date END) AS days,
       CAST(sum(CASE WHEN free THEN TRY_CAST(spend_usd AS DECIMAL(28,8)) END) AS DOUBLE) AS unattributed_spend,
       CAST(sum(TRY_CAST(spend_usd AS DECIMAL(28,8))) AS DOUBLE) AS total_spend,
       CAST(sum(CASE WHEN free THEN TRY_CAST(spend_usd AS DECIMAL(28,8)) END) AS DOUBLE) * 100
           / nullif(CAST(sum(TRY_CAST(spend_usd AS DECIMAL(28,8))) AS DOUBLE), 0) AS share_pct
FROM rows
GROUP BY country
HAVING count(CASE WHEN free THEN 1 END) > 0
