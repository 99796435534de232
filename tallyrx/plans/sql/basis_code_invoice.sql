-- Invoice of chain 'Dunmore Drug', March 2024, per drug type and billed basis.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code, h.chain_name,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, CASE WHEN d.multi_source_code = 'Y' OR (d.multi_source_code = 'O' AND f.dispense_as_written IN ('3','4','5','6'))
                     THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'NADAC' WHEN '13' THEN 'WAC'
                       WHEN '20' THEN 'NADAC' ELSE 'OTHER' END AS basis,
           coalesce(f.basis_of_reimbursement_determination_resp = '04', false) AS unc
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND lower(trim(ph.chain_name)) = 'dunmore drug'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
)
SELECT drug_type, basis, CAST(sum(sign) AS BIGINT) AS net_claims,
       CAST(sum(CASE WHEN unc THEN 0 ELSE sign * coalesce(ingredient_cost_paid_resp, 0) END) / 100 AS DECIMAL(18,2)) AS ingredient_cost,
       CAST(sum(CASE WHEN unc THEN 0 ELSE -sign * coalesce(total_paid_response, 0) END) / 100 AS DECIMAL(18,2)) AS fee,
       CAST(sum(sign * (coalesce(ingredient_cost_paid_resp, 0) + coalesce(dispensing_fee_paid_resp, 0)
                + coalesce(percentage_sales_tax_amount_paid, 0) + coalesce(amount_of_copay, 0))) / 100 AS DECIMAL(18,2)) AS reimbursement
FROM x GROUP BY 1, 2
