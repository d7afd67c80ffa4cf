-- Mean revenue of every day since the first charge, over the subscriptions that have reached it.
WITH e AS (
    SELECT subs_id, plan_id, country, status, CAST(event_date AS DATE) AS day,
           coalesce(TRY_CAST(customer_price_usd AS DECIMAL(28,8)), 0) AS usd
    FROM subscriber_events
), starts AS (
    SELECT subs_id, plan_id, country, day AS start FROM e WHERE status = 'Charged' AND subs_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subs_id ORDER BY day, plan_id NULLS LAST, country NULLS LAST) = 1
), observed AS (
    SELECT plan_id, country, k, count(*) AS subscriptions
    FROM starts, range(365) AS t(k) WHERE start + CAST(k AS INTEGER) <= (SELECT max(day) FROM e) GROUP BY ALL
), paid AS (
    SELECT s.plan_id, s.country, e.day - s.start AS k, CAST(sum(usd) AS DOUBLE) AS usd
    FROM starts s JOIN e ON e.subs_id = s.subs_id AND e.day >= s.start GROUP BY ALL
), means AS (
    SELECT o.plan_id, o.country, o.k, o.subscriptions, coalesce(p.usd, 0) / o.subscriptions AS mean
    FROM observed o LEFT JOIN paid p
    ON p.plan_id IS NOT DISTINCT FROM o.plan_id AND p.country IS NOT DISTINCT FROM o.country AND p.k = o.k
)
SELECT plan_id, country, max(subscriptions) AS subscriptions,
       CASE WHEN max(k) >= 29 THEN sum(mean) FILTER (k < 30) END AS value_30d,
       CASE WHEN max(k) >= 89 THEN sum(mean) FILTER (k < 90) END AS value_90d,
       CASE WHEN max(k) >= 364 THEN sum(mean) END AS value_365d
FROM means GROUP BY plan_id, country
