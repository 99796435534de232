-- 4.00 per net fully paid claim plus 90% of partially paid fill fees, BIN 610415, March 2024.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415' AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04') WHERE sign IS NOT NULL),
x AS (SELECT *, CASE WHEN coalesce(usual_and_customary_charge - coalesce(patient_pay_resp, 0) <= 1, false)
                     THEN 'partial' ELSE 'full' END AS flag FROM f),
l AS (
    SELECT flag, CAST(sum(sign) AS BIGINT) AS net_claims,
           CAST(sum(-sign * coalesce(total_paid_response, 0)) / 100 AS DECIMAL(18,2)) AS fee,
           CAST(CASE WHEN flag = 'full' THEN 4.00 * sum(sign)
                     ELSE round(0.9 * coalesce(sum(CASE WHEN sign = 1 THEN -coalesce(total_paid_response, 0) END), 0)::DECIMAL(18,0) / 100, 2) END
                AS DECIMAL(18,2)) AS payout
    FROM x GROUP BY flag
)
SELECT * FROM l
UNION ALL SELECT 'Total', CAST(coalesce(sum(net_claims), 0) AS BIGINT), CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)),
                 CAST(coalesce(sum(payout), 0) AS DECIMAL(18,2)) FROM l
