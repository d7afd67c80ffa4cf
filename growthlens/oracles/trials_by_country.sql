-- Distinct subscriptions per country whose offer type contains 'Trial'.
SELECT country, count(DISTINCT subs_id) AS trials
FROM subscriber_events
WHERE subscription_offer_type LIKE '%Trial%'
GROUP BY country
