-- Half-monthly invoice of chain E05 on BIN 610415 with vendor and pharmacy dues.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-15' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS basis, -f.sign * coalesce(f.total_paid_response, 0) AS fee_c
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'E05'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
)
SELECT drug_type, basis, CAST(sum(sign) AS BIGINT) AS net_claims,
       CAST(sum(sign * coalesce(ingredient_cost_paid_resp, 0)) / 100 AS DECIMAL(18,2)) AS ingredient_cost,
       CAST(sum(fee_c) / 100 AS DECIMAL(18,2)) AS fee,
       CAST(sum(sign * coalesce(patient_pay_resp, 0)) / 100 AS DECIMAL(18,2)) AS patient_pay,
       CAST(sum(CASE WHEN (sign = 1 AND fee_c > 0) OR (sign = -1 AND fee_c < 0) THEN fee_c ELSE 0 END) / 100 AS DECIMAL(18,2)) AS due_vendor,
       CAST(sum(CASE WHEN (sign = 1 AND fee_c > 0) OR (sign = -1 AND fee_c < 0) THEN 0 ELSE fee_c END) / 100 AS DECIMAL(18,2)) AS due_pharmacy
FROM x GROUP BY 1, 2
