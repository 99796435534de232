-- Claim combinations of chain A14 in March 2024 missing from its rate card.
WITH f AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
c AS (
    SELECT f.bin_number, CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS basis
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'A14'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
)
SELECT bin_number, drug_type, basis, count(*) AS claims FROM c
WHERE NOT EXISTS (SELECT 1 FROM chain_rates r WHERE lower(trim(r.chain_name)) = 'alder drug'
                  AND r.bin_number = c.bin_number AND r.drug_type = c.drug_type AND r.price_basis = c.basis)
GROUP BY 1, 2, 3
