-- Type and non-null count of every column of ad_spend.
SELECT 'date' AS column_name, 'string' AS data_type, count(date) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'account_id' AS column_name, 'string' AS data_type, count(account_id) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'account_name' AS column_name, 'string' AS data_type, count(account_name) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'campaign_id' AS column_name, 'string' AS data_type, count(campaign_id) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'country' AS column_name, 'string' AS data_type, count(country) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'campaign_name' AS column_name, 'string' AS data_type, count(campaign_name) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'platform' AS column_name, 'string' AS data_type, count(platform) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'channel' AS column_name, 'string' AS data_type, count(channel) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'campaign_type' AS column_name, 'string' AS data_type, count(campaign_type) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'spend_usd' AS column_name, 'double' AS data_type, count(spend_usd) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'clicks' AS column_name, 'double' AS data_type, count(clicks) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
UNION ALL
SELECT 'impressions' AS column_name, 'double' AS data_type, count(impressions) AS non_null, (SELECT count(*) FROM ad_spend) AS row_count FROM ad_spend
