-- 4.00 per net claim for group G0007, 3.00 for others, BIN 610415, March 2024.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415') WHERE sign IS NOT NULL),
x AS (SELECT CASE WHEN group_id = 'G0007' THEN '4.00' ELSE '3.00' END AS rate_group,
             CASE WHEN basis_of_reimbursement_determination_resp = '04' THEN 0 ELSE sign END AS counted FROM f),
l AS (SELECT rate_group, CAST(sum(counted) AS BIGINT) AS net_claims,
             CAST(CAST(rate_group AS DECIMAL(4,2)) * sum(counted) AS DECIMAL(18,2)) AS payout FROM x GROUP BY 1)
SELECT * FROM l
UNION ALL SELECT 'Total', CAST(coalesce(sum(net_claims), 0) AS BIGINT), CAST(coalesce(sum(payout), 0) AS DECIMAL(18,2)) FROM l
