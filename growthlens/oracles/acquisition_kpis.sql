-- Corrected marketing metrics: every conversion, payment and ad row counted once per cohort.
WITH subs AS (
    SELECT subs_id, CAST(event_date AS DATE) AS event_date, country, customer_currency,
           subscription_offer_type, subscription_offer_duration, status, event_type,
           CASE WHEN NOT isnan(customer_price) THEN customer_price END AS customer_price,
           CASE WHEN NOT isnan(customer_price_usd) THEN customer_price_usd END AS customer_price_usd,
           CAST(round(CASE WHEN NOT isnan(developer_proceeds_usd) THEN developer_proceeds_usd END) AS INTEGER)
               AS developer_proceeds_usd
    FROM subscriber_events
),
ads AS (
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
offers AS (
    SELECT subs_id, event_date AS offer_event_date, country,
           bool_or(subscription_offer_type = 'Free Trial') AS free_trial
    FROM subs WHERE subscription_offer_duration = '7 Days' GROUP BY ALL
),
paid AS (
    SELECT o.subs_id, o.offer_event_date, o.country, count(*) AS events,
           sum(TRY_CAST(b.customer_price_usd AS DECIMAL(28,8))) AS usd
    FROM offers o JOIN subs b ON o.subs_id = b.subs_id
    WHERE b.status = 'Charged' AND b.event_date BETWEEN o.offer_event_date AND o.offer_event_date + 10
    GROUP BY ALL
),
cohorts AS (
    SELECT o.offer_event_date, o.country, count(o.subs_id) AS n,
           count(CASE WHEN o.free_trial AND o.subs_id IS NOT NULL THEN 1 END) AS t,
           count(CASE WHEN p.events > 0 THEN 1 END) AS c,
           coalesce(sum(p.usd), 0) AS g
    FROM offers o LEFT JOIN paid p
      ON o.subs_id = p.subs_id AND o.offer_event_date = p.offer_event_date AND o.country IS NOT DISTINCT FROM p.country
    GROUP BY ALL
),
spend AS (
    SELECT date, country, sum(TRY_CAST(spend_usd AS DECIMAL(28,8))) AS s, sum(impressions) AS i, sum(clicks) AS k
    FROM ads WHERE platform = 'IOS' AND country IS NOT NULL GROUP BY ALL
)
SELECT c.country, c.offer_event_date, c.n AS free_7dt, c.c AS purchase_from_7dt_10d,
       s.i AS impressions, s.k AS clicks, round(CAST(s.s AS DOUBLE), 2) AS spend,
       round(c.c * 100.0 / nullif(c.n, 0), 2) AS subscription_rate,
       round(CAST(c.g AS DOUBLE), 2) AS gross_revenue,
       round(CAST(c.g AS DOUBLE) / nullif(CAST(s.s AS DOUBLE), 0), 2) AS roas,
       round(CAST(s.s AS DOUBLE) * 1000 / nullif(s.i, 0), 2) AS cpm,
       round(CAST(s.s AS DOUBLE) / nullif(s.k, 0), 2) AS cpc,
       round(CAST(s.s AS DOUBLE) / nullif(c.t, 0), 2) AS cpt,
       round(CAST(s.s AS DOUBLE) / nullif(c.c, 0), 2) AS cpa
FROM cohorts c LEFT JOIN spend s ON c.offer_event_date = s.date AND c.country = s.country
