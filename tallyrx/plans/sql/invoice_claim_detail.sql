-- Claim detail behind the A14 March 2024 invoice: one signed row per fill or reversal.
WITH fills AS (
    SELECT DISTINCT * FROM claims
    WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
      AND bin_number IN ('610415', '004872', '610592')
),
signed AS (
    SELECT *, CASE WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                        AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1 ELSE -1 END AS sign,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM fills
    WHERE (CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
           AND CAST(valid_to AS DATE) > DATE '2024-03-31')
       OR (valid_from < TIMESTAMP '2024-03-01 00:00:00'
           AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
),
pharm AS (
    SELECT s.correlation_id, p.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY p.valid_from DESC, p.chain_code) AS rk
    FROM signed s JOIN pharmacy_history p ON p.npi = s.npi AND p.valid_from <= s.probe AND s.probe < p.valid_to
),
drug AS (
    SELECT s.correlation_id, d.multi_source_code, d.name_type_code,
           row_number() OVER (PARTITION BY s.correlation_id
                              ORDER BY d.valid_from DESC, d.multi_source_code, d.name_type_code) AS rk
    FROM signed s JOIN drug_history d ON d.ndc = s.product_id AND d.valid_from <= s.probe AND s.probe < d.valid_to
)
SELECT s.authorization_number, s.correlation_id, s.npi, lpad(CAST(s.product_id AS VARCHAR), 11, '0') AS ndc,
       s.claim_date_of_service, CAST(s.valid_from AS DATE) AS fill_date,
       CASE WHEN s.sign = -1 THEN CAST(s.valid_to AS DATE) END AS reversal_date,
       CASE WHEN s.sign = 1 THEN 'B1' ELSE 'B2' END AS transaction_label,
       CASE WHEN s.dispense_as_written = '5' OR dr.multi_source_code = 'Y'
                 OR (s.claim_date_of_service >= DATE '2024-04-01' AND s.bin_number = '004872'
                     AND dr.name_type_code = 'G') THEN 'generic' ELSE 'brand' END AS drug_type,
       CAST(CASE WHEN s.basis_of_reimbursement_determination_resp = '04' THEN 0
                 ELSE s.sign * coalesce(s.ingredient_cost_paid_resp, 0) / 100 END AS DECIMAL(18,2)) AS ingredient_cost,
       CAST(CASE WHEN s.basis_of_reimbursement_determination_resp = '04' THEN 0
                 ELSE -s.sign * coalesce(s.total_paid_response, 0) / 100 END AS DECIMAL(18,2)) AS fee
FROM signed s
JOIN pharm ph ON ph.correlation_id = s.correlation_id AND ph.rk = 1 AND ph.chain_code = 'A14'
LEFT JOIN drug dr ON dr.correlation_id = s.correlation_id AND dr.rk = 1
