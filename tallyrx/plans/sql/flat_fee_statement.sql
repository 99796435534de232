-- 3.00 per net non-excluded claim on BIN 610415, March 2024.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415') WHERE sign IS NOT NULL),
d AS (SELECT s.correlation_id, h.is_otc,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.is_otc NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (SELECT f.sign, coalesce(f.basis_of_reimbursement_determination_resp = '04', false) OR coalesce(d.is_otc, false) AS excl
      FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1)
SELECT CAST(coalesce(sum(CASE WHEN NOT excl THEN sign ELSE 0 END), 0) AS BIGINT) AS net_claims,
       CAST(coalesce(sum(CASE WHEN excl THEN sign ELSE 0 END), 0) AS BIGINT) AS excluded_claims,
       CAST(3.00 * coalesce(sum(CASE WHEN NOT excl THEN sign ELSE 0 END), 0) AS DECIMAL(18,2)) AS payout,
       DATE '2024-03-31' AS statement_date, DATE '2024-05-15' AS due_date
FROM x
