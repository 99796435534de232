-- Signed ledger of March 2024: +1 period fills, -1 prior-period reversals.
WITH f AS (
    SELECT DISTINCT * FROM claims
    WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
),
s AS (
    SELECT *, CASE
        WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
             AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
        WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
             AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1
        END AS sign
    FROM f
)
SELECT correlation_id, authorization_number, CAST(sign AS INTEGER) AS sign,
       CASE WHEN sign = 1 THEN valid_from ELSE valid_to END AS event_time,
       CAST(-sign * coalesce(total_paid_response, 0) / 100 AS DECIMAL(18,2)) AS signed_fee,
       CAST(sign * coalesce(ingredient_cost_paid_resp, 0) / 100 AS DECIMAL(18,2)) AS signed_ic
FROM s WHERE sign IS NOT NULL
