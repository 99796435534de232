-- Half of the fee beyond five dollars, half-up to cents, signed; March 2024 ledger.
WITH s AS (
    SELECT DISTINCT correlation_id, CASE
        WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
             AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
        WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
             AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1
        END AS sign, coalesce(total_paid_response, 0) AS tpr
    FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
)
SELECT correlation_id, CAST(sign AS INTEGER) AS sign,
       CAST(sign * ((greatest(abs(tpr) - 500, 0) + 1) // 2) / 100 AS DECIMAL(18,2)) AS share
FROM s WHERE sign IS NOT NULL
