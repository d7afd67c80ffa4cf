-- Every raw subscription value longer than its column's declared width.
SELECT subs_id, event_date, 'subs_id' AS column_name, CAST(length(subs_id) AS INTEGER) AS length
FROM subscriber_events WHERE length(subs_id) > 250
UNION ALL
SELECT subs_id, event_date, 'app_name' AS column_name, CAST(length(app_name) AS INTEGER) AS length
FROM subscriber_events WHERE length(app_name) > 250
UNION ALL
SELECT subs_id, event_date, 'subscription_name' AS column_name, CAST(length(subscription_name) AS INTEGER) AS length
FROM subscriber_events WHERE length(subscription_name) > 250
UNION ALL
SELECT subs_id, event_date, 'plan_name' AS column_name, CAST(length(plan_name) AS INTEGER) AS length
FROM subscriber_events WHERE length(plan_name) > 250
UNION ALL
SELECT subs_id, event_date, 'plan_id' AS column_name, CAST(length(plan_id) AS INTEGER) AS length
FROM subscriber_events WHERE length(plan_id) > 250
UNION ALL
SELECT subs_id, event_date, 'duration' AS column_name, CAST(length(duration) AS INTEGER) AS length
FROM subscriber_events WHERE length(duration) > 250
UNION ALL
SELECT subs_id, event_date, 'standard_subscription_duration' AS column_name, CAST(length(standard_subscription_duration) AS INTEGER) AS length
FROM subscriber_events WHERE length(standard_subscription_duration) > 250
UNION ALL
SELECT subs_id, event_date, 'subscription_offer_name' AS column_name, CAST(length(subscription_offer_name) AS INTEGER) AS length
FROM subscriber_events WHERE length(subscription_offer_name) > 250
UNION ALL
SELECT subs_id, event_date, 'promotional_offer_id' AS column_name, CAST(length(promotional_offer_id) AS INTEGER) AS length
FROM subscriber_events WHERE length(promotional_offer_id) > 250
UNION ALL
SELECT subs_id, event_date, 'subscription_offer_type' AS column_name, CAST(length(subscription_offer_type) AS INTEGER) AS length
FROM subscriber_events WHERE length(subscription_offer_type) > 250
UNION ALL
SELECT subs_id, event_date, 'subscription_offer_duration' AS column_name, CAST(length(subscription_offer_duration) AS INTEGER) AS length
FROM subscriber_events WHERE length(subscription_offer_duration) > 250
UNION ALL
SELECT subs_id, event_date, 'marketing_optin_duration' AS column_name, CAST(length(marketing_optin_duration) AS INTEGER) AS length
FROM subscriber_events WHERE length(marketing_optin_duration) > 250
UNION ALL
SELECT subs_id, event_date, 'customer_currency' AS column_name, CAST(length(customer_currency) AS INTEGER) AS length
FROM subscriber_events WHERE length(customer_currency) > 50
UNION ALL
SELECT subs_id, event_date, 'device' AS column_name, CAST(length(device) AS INTEGER) AS length
FROM subscriber_events WHERE length(device) > 50
UNION ALL
SELECT subs_id, event_date, 'country' AS column_name, CAST(length(country) AS INTEGER) AS length
FROM subscriber_events WHERE length(country) > 50
UNION ALL
SELECT subs_id, event_date, 'subscriber_id_reset' AS column_name, CAST(length(subscriber_id_reset) AS INTEGER) AS length
FROM subscriber_events WHERE length(subscriber_id_reset) > 50
UNION ALL
SELECT subs_id, event_date, 'refund' AS column_name, CAST(length(refund) AS INTEGER) AS length
FROM subscriber_events WHERE length(refund) > 50
UNION ALL
SELECT subs_id, event_date, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length
FROM subscriber_events WHERE length(status) > 50
UNION ALL
SELECT subs_id, event_date, 'event_type' AS column_name, CAST(length(event_type) AS INTEGER) AS length
FROM subscriber_events WHERE length(event_type) > 50
UNION ALL
SELECT subs_id, event_date, 'event_date' AS column_name, CAST(length(event_date) AS INTEGER) AS length
FROM subscriber_events WHERE length(event_date) > 250
UNION ALL
SELECT subs_id, event_date, 'purchase_date' AS column_name, CAST(length(purchase_date) AS INTEGER) AS length
FROM subscriber_events WHERE length(purchase_date) > 250
UNION ALL
SELECT subs_id, event_date, 'report_date' AS column_name, CAST(length(report_date) AS INTEGER) AS length
FROM subscriber_events WHERE length(report_date) > 250
