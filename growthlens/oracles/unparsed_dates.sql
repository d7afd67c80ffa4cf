-- Raw date texts that the lenient reading turns into null, with their counts.
SELECT 'subscriber_events.purchase_date' AS source, purchase_date AS raw_text, count(*) AS rows
FROM subscriber_events WHERE coalesce(
        CAST(try_strptime(regexp_extract(purchase_date, '^(\d{4}-\d{2}-\d{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE),
        CAST(try_strptime(purchase_date, '%m/%d/%Y') AS DATE),
        CAST(try_strptime(purchase_date, '%d/%m/%Y') AS DATE),
        CAST(try_strptime(purchase_date, '%Y/%m/%d') AS DATE)) IS NULL GROUP BY purchase_date
UNION ALL
SELECT 'ad_spend.date' AS source, date AS raw_text, count(*) AS rows
FROM ad_spend WHERE coalesce(
        CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([ T].*)?$', 1), '%Y-%m-%d') AS DATE),
        CAST(try_strptime(date, '%m/%d/%Y') AS DATE),
        CAST(try_strptime(date, '%d/%m/%Y') AS DATE),
        CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) IS NULL GROUP BY date
