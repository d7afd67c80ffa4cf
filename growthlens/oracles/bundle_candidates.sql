-- Pairs of products that at least two buyers, and one in 5000 of all, have both bought.
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_purchases),
n AS (SELECT count(DISTINCT user_id) AS buyers FROM b),
p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers_both
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.buyers AS buyers_a, c.buyers AS buyers_b, buyers_both,
       CAST(buyers_both AS DOUBLE) * n.buyers / (CAST(a.buyers AS DOUBLE) * c.buyers) AS lift
FROM pairs JOIN p a ON a.product_id = product_a JOIN p c ON c.product_id = product_b, n
WHERE buyers_both >= 2 AND 5000 * buyers_both >= n.buyers
