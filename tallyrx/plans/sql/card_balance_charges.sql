-- Running open-claim balance per cardholder and the charge each balance step triggers.
WITH f AS (
    SELECT DISTINCT correlation_id, cardholder_id, valid_from, valid_to FROM claims
    WHERE fill_status = 'filled'
      AND valid_to >= CAST(date_trunc('month', valid_from) + INTERVAL 1 MONTH AS TIMESTAMP)
),
e AS (
    SELECT correlation_id, cardholder_id, valid_from AS event_time, 1 AS delta FROM f
    UNION ALL
    SELECT correlation_id, cardholder_id, valid_to, -1 FROM f WHERE valid_to < TIMESTAMP '2026-01-01 00:00:00'
),
b AS (
    SELECT *, sum(delta) OVER (PARTITION BY cardholder_id ORDER BY event_time, correlation_id, delta
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM e
)
SELECT cardholder_id, correlation_id, CAST(delta AS INTEGER) AS delta, event_time, CAST(balance AS BIGINT) AS balance,
       CAST(CASE WHEN balance - delta = 0 AND balance = 1 THEN 4.50 WHEN balance - delta = 1 AND balance = 2 THEN 3.50
                 WHEN balance - delta = 1 AND balance = 0 THEN -4.50 WHEN balance - delta = 2 AND balance = 1 THEN -3.50
                 ELSE 0 END AS DECIMAL(10,2)) AS deduction,
       CAST(CASE WHEN balance - delta = 0 AND balance = 1 THEN 4.00 WHEN balance - delta = 1 AND balance = 0 THEN -4.00
                 ELSE 0 END AS DECIMAL(10,2)) AS outstanding
FROM b
