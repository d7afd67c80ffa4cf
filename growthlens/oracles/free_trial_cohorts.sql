-- Offered and free-trial subscriptions per 7-day offer day and country.
SELECT CAST(event_date AS DATE) AS offer_event_date, country,
       count(DISTINCT subs_id) AS free_7dt,
       count(DISTINCT CASE WHEN subscription_offer_type = 'Free Trial' THEN subs_id END) AS free_trial_count
FROM subscriber_events
WHERE subscription_offer_duration = '7 Days'
GROUP BY ALL
