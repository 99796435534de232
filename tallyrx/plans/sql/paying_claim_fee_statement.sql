-- 1.00 per net paying claim, BIN 610415, November 2024, service from 2024-10-01.
WITH p AS (
    SELECT DISTINCT * FROM claims
    WHERE bin_number = '610415' AND claim_date_of_service >= DATE '2024-10-01'
      AND CAST(valid_from AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
),
ev AS (
    SELECT total_paid_response, 1 AS sign FROM p f WHERE transaction_code = 'B1'
      AND NOT EXISTS (SELECT 1 FROM p r WHERE r.transaction_code = 'B2' AND r.fill_correlation_id = f.correlation_id)
    UNION ALL
    SELECT total_paid_response, -1 FROM p WHERE transaction_code = 'B2' AND transaction_response_status IS DISTINCT FROM 'S'
)
SELECT count(*) FILTER (WHERE sign = 1 AND -total_paid_response > 0) AS fills,
       count(*) FILTER (WHERE sign = -1 AND -total_paid_response > 0) AS reversals,
       CAST(count(*) FILTER (WHERE sign = 1 AND -total_paid_response > 0)
            - count(*) FILTER (WHERE sign = -1 AND -total_paid_response > 0) AS BIGINT) AS net_claims,
       CAST(1.00 * (count(*) FILTER (WHERE sign = 1 AND -total_paid_response > 0)
            - count(*) FILTER (WHERE sign = -1 AND -total_paid_response > 0)) AS DECIMAL(18,2)) AS payout
FROM ev
