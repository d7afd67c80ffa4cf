-- Daily snapshot count, low, high and close per currency key and base.
WITH usable AS (
    SELECT response_id, received_at, body FROM fx_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.quotes') = 'OBJECT'
),
rates AS (
    SELECT response_id, e.key AS currency, e.value AS rate,
           coalesce(json_extract_string(body, '$.source'), 'USD') AS base,
           make_timestamp(CAST(json_extract_string(body, '$.timestamp') AS BIGINT) * 1000000) AS date
    FROM (SELECT *, unnest(map_entries(CAST(json_extract(body, '$.quotes') AS MAP(VARCHAR, DOUBLE)))) AS e
          FROM usable)
),
ranked AS (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(date AS DATE), currency, base
                              ORDER BY date DESC, response_id DESC) AS rn
    FROM rates WHERE date IS NOT NULL
)
SELECT day, currency, base, count(*) AS snapshots, min(rate) AS low, max(rate) AS high,
       max(CASE WHEN rn = 1 THEN rate END) AS close
FROM ranked GROUP BY day, currency, base
