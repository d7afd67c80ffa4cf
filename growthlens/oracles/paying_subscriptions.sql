-- Distinct subscriptions that some charge pays for at each month end, gained and lost since the one before.
WITH latest AS (SELECT max(CAST(event_date AS DATE)) AS day FROM subscriber_events),
ends AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM latest, range(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 MONTH) AS t(m)
    WHERE last_day(m) <= latest.day
), paid AS (
    SELECT subs_id, country, CAST(event_date AS DATE) AS first_day,
           CAST(CAST(event_date AS DATE) + CAST(duration AS INTERVAL) AS DATE) AS end_day
    FROM subscriber_events
    WHERE status = 'Charged' AND subs_id IS NOT NULL AND regexp_full_match(duration, '\d+ (Day|Week|Month|Year)s?')
), active AS (
    SELECT DISTINCT month_end, country, subs_id
    FROM ends JOIN paid ON first_day <= month_end AND month_end < end_day
), states AS (
    SELECT e.month_end, k.country, k.subs_id,
           EXISTS (SELECT 1 FROM active a WHERE a.month_end = e.month_end AND a.subs_id = k.subs_id
                   AND a.country IS NOT DISTINCT FROM k.country) AS now,
           EXISTS (SELECT 1 FROM active a WHERE a.month_end = date_trunc('month', e.month_end) - INTERVAL 1 DAY
                   AND a.subs_id = k.subs_id AND a.country IS NOT DISTINCT FROM k.country) AS before
    FROM ends e CROSS JOIN (SELECT DISTINCT country, subs_id FROM active) k
)
SELECT month_end, country, count(*) FILTER (now) AS active, count(*) FILTER (now AND NOT before) AS gained,
       count(*) FILTER (before AND NOT now) AS lost
FROM states WHERE now OR before GROUP BY month_end, country
