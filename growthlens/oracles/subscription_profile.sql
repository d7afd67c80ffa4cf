-- Type and non-null count of every column of subscriber_events.
SELECT 'subs_id' AS column_name, 'string' AS data_type, count(subs_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'event_date' AS column_name, 'string' AS data_type, count(event_date) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'app_name' AS column_name, 'string' AS data_type, count(app_name) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'app_apple_id' AS column_name, 'bigint' AS data_type, count(app_apple_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_name' AS column_name, 'string' AS data_type, count(subscription_name) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'plan_name' AS column_name, 'string' AS data_type, count(plan_name) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'plan_id' AS column_name, 'string' AS data_type, count(plan_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'duration' AS column_name, 'string' AS data_type, count(duration) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_apple_id' AS column_name, 'bigint' AS data_type, count(subscription_apple_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_group_id' AS column_name, 'int' AS data_type, count(subscription_group_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'standard_subscription_duration' AS column_name, 'string' AS data_type, count(standard_subscription_duration) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_offer_name' AS column_name, 'string' AS data_type, count(subscription_offer_name) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'promotional_offer_id' AS column_name, 'string' AS data_type, count(promotional_offer_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_offer_type' AS column_name, 'string' AS data_type, count(subscription_offer_type) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscription_offer_duration' AS column_name, 'string' AS data_type, count(subscription_offer_duration) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'marketing_optin_duration' AS column_name, 'string' AS data_type, count(marketing_optin_duration) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'customer_price' AS column_name, 'double' AS data_type, count(customer_price) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'customer_currency' AS column_name, 'string' AS data_type, count(customer_currency) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'developer_proceeds' AS column_name, 'double' AS data_type, count(developer_proceeds) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'customer_price_usd' AS column_name, 'double' AS data_type, count(customer_price_usd) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'developer_proceeds_usd' AS column_name, 'double' AS data_type, count(developer_proceeds_usd) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'comm_taxes_usd' AS column_name, 'double' AS data_type, count(comm_taxes_usd) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'per_comm_taxes' AS column_name, 'double' AS data_type, count(per_comm_taxes) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'device' AS column_name, 'string' AS data_type, count(device) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'country' AS column_name, 'string' AS data_type, count(country) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscriber_id' AS column_name, 'bigint' AS data_type, count(subscriber_id) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'subscriber_id_reset' AS column_name, 'string' AS data_type, count(subscriber_id_reset) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'refund' AS column_name, 'string' AS data_type, count(refund) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'purchase_date' AS column_name, 'string' AS data_type, count(purchase_date) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'units' AS column_name, 'bigint' AS data_type, count(units) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'report_date' AS column_name, 'string' AS data_type, count(report_date) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'status' AS column_name, 'string' AS data_type, count(status) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
UNION ALL
SELECT 'event_type' AS column_name, 'string' AS data_type, count(event_type) AS non_null, (SELECT count(*) FROM subscriber_events) AS row_count FROM subscriber_events
