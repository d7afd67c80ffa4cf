-- Countries with IOS ad rows but no subscription events.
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
)
SELECT DISTINCT country FROM ads WHERE platform = 'IOS' AND country IS NOT NULL
EXCEPT
SELECT DISTINCT country FROM subscriber_events WHERE country IS NOT NULL
