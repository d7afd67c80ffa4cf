-- Refunds as a share of charged events per country and month.
SELECT country, CAST(date_trunc('month', CAST(event_date AS DATE)) AS DATE) AS month,
       count(CASE WHEN status = 'Charged' THEN 1 END) AS charged,
       count(CASE WHEN event_type = 'Refund' THEN 1 END) AS refunds,
       count(CASE WHEN event_type = 'Refund' THEN 1 END) * 100.0
           / nullif(count(CASE WHEN status = 'Charged' THEN 1 END), 0) AS refund_rate
FROM subscriber_events GROUP BY 1, 2
