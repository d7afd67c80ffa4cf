-- First day since their start by which each month's new trial subscriptions have earned their ad spend.
WITH e AS (
    SELECT subs_id, country, CAST(event_date AS DATE) AS day, subscription_offer_duration AS offer,
           coalesce(CASE WHEN NOT isnan(customer_price_usd) THEN TRY_CAST(customer_price_usd AS DECIMAL(28,8)) END, 0) AS usd
    FROM subscriber_events WHERE subs_id IS NOT NULL
), first_day AS (SELECT subs_id, min(day) AS start FROM e WHERE offer = '7 Days' GROUP BY subs_id),
starts AS (
    SELECT f.subs_id, f.start, date_trunc('month', f.start) AS offer_month, min(e.country) AS country
    FROM first_day f JOIN e ON e.subs_id = f.subs_id AND e.day = f.start AND e.offer = '7 Days' GROUP BY ALL
), earned AS (
    SELECT s.offer_month, s.country, e.day - s.start AS day, sum(e.usd) AS usd
    FROM starts s JOIN e ON e.subs_id = s.subs_id AND e.day >= s.start GROUP BY ALL
), running AS (
    SELECT *, sum(usd) OVER (PARTITION BY offer_month, country ORDER BY day) AS total FROM earned
), ads AS (
    SELECT date_trunc('month', d) AS month, country, sum(spend) AS spend FROM (
        SELECT coalesce(try_strptime(left(date, 10), '%Y-%m-%d'), try_strptime(date, '%m/%d/%Y')) AS d,
               nullif(nullif(country, ''), 'NaN') AS country,
               CASE WHEN NOT isnan(spend_usd) THEN TRY_CAST(spend_usd AS DECIMAL(28,8)) END AS spend
        FROM ad_spend WHERE platform = 'IOS')
    WHERE d IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT CAST(g.offer_month AS DATE) AS offer_month, g.country, g.subscriptions, CAST(ads.spend AS DOUBLE) AS spend,
       (SELECT CAST(sum(usd) AS DOUBLE) FROM earned x
        WHERE x.offer_month = g.offer_month AND x.country IS NOT DISTINCT FROM g.country) AS revenue,
       (SELECT min(day) FROM running r WHERE r.offer_month = g.offer_month
        AND r.country IS NOT DISTINCT FROM g.country AND r.total >= ads.spend) AS payback_day
FROM (SELECT offer_month, country, count(*) AS subscriptions FROM starts GROUP BY ALL) g
LEFT JOIN ads ON ads.month = g.offer_month AND ads.country = g.country
