-- +1 at payment and -1 at reversal (before 2026-01-01) for fills that outlive their month.
WITH f AS (
    SELECT DISTINCT correlation_id, cardholder_id, valid_from, valid_to FROM claims
    WHERE fill_status = 'filled'
      AND valid_to >= CAST(date_trunc('month', valid_from) + INTERVAL 1 MONTH AS TIMESTAMP)
)
SELECT correlation_id, cardholder_id, valid_from AS event_time, CAST(1 AS INTEGER) AS delta FROM f
UNION ALL
SELECT correlation_id, cardholder_id, valid_to, CAST(-1 AS INTEGER) FROM f
WHERE valid_to < TIMESTAMP '2026-01-01 00:00:00'
