-- Signed fee of March 2024 split into amounts due to the vendor and to the pharmacy.
WITH s AS (
    SELECT DISTINCT correlation_id, CASE
        WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
             AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
        WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
             AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1
        END AS sign, -coalesce(total_paid_response, 0) AS fee_cents
    FROM claims WHERE fill_status = 'filled'
),
v AS (
    SELECT *, sign * fee_cents AS signed_cents,
           CASE WHEN (sign = 1 AND sign * fee_cents > 0) OR (sign = -1 AND sign * fee_cents < 0)
                THEN sign * fee_cents ELSE 0 END AS vendor_cents
    FROM s WHERE sign IS NOT NULL
)
SELECT correlation_id, CAST(sign AS INTEGER) AS sign, CAST(signed_cents / 100 AS DECIMAL(18,2)) AS fee,
       CAST(vendor_cents / 100 AS DECIMAL(18,2)) AS due_vendor,
       CAST((signed_cents - vendor_cents) / 100 AS DECIMAL(18,2)) AS due_pharmacy
FROM v
