-- Subscriptions converted within ten days of a 7-day offer, and those with a renewal 30, 90 and 180 days later.
WITH e AS (
    SELECT subs_id, country, CAST(event_date AS DATE) AS day, event_type, subscription_offer_duration AS offer
    FROM subscriber_events
), latest AS (SELECT max(day) AS day FROM e), started AS (
    SELECT CAST(date_trunc('month', o.day) AS DATE) AS offer_month, o.country, o.subs_id, min(c.day) AS start
    FROM e o JOIN e c ON c.subs_id = o.subs_id AND c.event_type = 'New Paid Subscription From Trial'
                     AND c.day BETWEEN o.day AND o.day + 10
    WHERE o.offer = '7 Days' GROUP BY ALL
), lasted AS (
    SELECT s.*, (SELECT max(r.day) FROM e r WHERE r.subs_id = s.subs_id AND r.event_type = 'Renewal') - start AS days
    FROM started s
), groups AS (
    SELECT offer_month, country, count(*) AS converted, max(start) AS start,
           count(*) FILTER (days >= 30) AS renewing_1m, count(*) FILTER (days >= 90) AS renewing_3m,
           count(*) FILTER (days >= 180) AS renewing_6m
    FROM lasted GROUP BY offer_month, country
)
SELECT offer_month, country, converted, renewing_1m, renewing_3m, renewing_6m,
       CASE WHEN start + 30 <= latest.day THEN 100.0 * renewing_1m / converted END AS retention_1m_pct,
       CASE WHEN start + 90 <= latest.day THEN 100.0 * renewing_3m / converted END AS retention_3m_pct,
       CASE WHEN start + 180 <= latest.day THEN 100.0 * renewing_6m / converted END AS retention_6m_pct
FROM groups, latest
