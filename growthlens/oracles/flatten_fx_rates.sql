-- One row per quote entry of every usable saved response.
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
)
SELECT currency, rate, base, date FROM rates
