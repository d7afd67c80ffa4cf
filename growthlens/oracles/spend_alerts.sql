-- Daily spend against the median of the days with rows among the 28 before.
WITH ads AS (
    SELECT nullif(nullif(campaign_id, ''), 'NaN') AS campaign_id, nullif(nullif(country, ''), 'NaN') AS country,
           coalesce(
               CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(date, '%m/%d/%Y') AS DATE),
               CAST(try_strptime(date, '%d/%m/%Y') AS DATE),
               CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) AS date,
           CASE WHEN NOT isnan(spend_usd) THEN TRY_CAST(spend_usd AS DECIMAL(28,8)) END AS usd
    FROM ad_spend
), daily AS (
    SELECT date, campaign_id, country, sum(usd) AS spend FROM ads WHERE date IS NOT NULL AND usd IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.date, d.campaign_id, d.country, d.spend, median(p.spend) AS usual, count(*) AS days
    FROM daily d JOIN daily p ON p.campaign_id IS NOT DISTINCT FROM d.campaign_id
        AND p.country IS NOT DISTINCT FROM d.country AND p.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY ALL
)
SELECT date, campaign_id, country, CAST(spend AS DOUBLE) AS spend, CAST(usual AS DOUBLE) AS usual_spend,
       CAST(spend AS DOUBLE) / CAST(usual AS DOUBLE) AS ratio
FROM compared WHERE days >= 7 AND usual > 0 AND (spend > 3 * usual OR 3 * spend < usual)
