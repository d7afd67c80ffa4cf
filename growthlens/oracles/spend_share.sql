-- Share of IOS spend per market; ZA, MX and null countries stay in the total.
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
t AS (SELECT sum(TRY_CAST(spend_usd AS DECIMAL(28,8))) AS total FROM ads WHERE platform = 'IOS'),
g AS (SELECT country, sum(TRY_CAST(spend_usd AS DECIMAL(28,8))) AS spend FROM ads
      WHERE platform = 'IOS' AND country NOT IN ('ZA', 'MX') GROUP BY country)
SELECT country, CAST(spend AS DOUBLE) AS spend,
       CAST(spend AS DOUBLE) * 100 / nullif(CAST(total AS DOUBLE), 0) AS percentage_of_total
FROM g, t
