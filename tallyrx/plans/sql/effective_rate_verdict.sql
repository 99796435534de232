-- Dunmore Drug, 2025 Q1: effective discount per drug type against 0, 30 or 17 percent.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND CAST(valid_to AS DATE) > DATE '2025-03-31' AND basis_of_reimbursement_determination_resp IN ('03', '20')),
ph AS (SELECT s.correlation_id, h.chain_code, h.chain_name,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND lower(trim(ph.chain_name)) = 'dunmore drug'),
d AS (SELECT s.correlation_id, h.nadac_is_generic, h.multi_source_code, h.name_type_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.nadac_is_generic NULLS LAST, h.multi_source_code NULLS LAST, h.name_type_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
p AS (SELECT s.correlation_id, h.awp, h.nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, p.awp, p.nadac, CASE WHEN f.basis_of_reimbursement_determination_resp = '20' THEN 'NADAC' ELSE 'AWP' END AS basis,
           CASE WHEN (CASE WHEN f.claim_date_of_service < DATE '2025-04-01'
                           THEN coalesce(d.nadac_is_generic, false)
                                OR (f.basis_of_reimbursement_determination_resp = '03' AND (d.multi_source_code = 'Y' OR (d.multi_source_code = 'M' AND d.name_type_code = 'G')))
                           ELSE d.multi_source_code = 'Y' OR (d.multi_source_code = 'O' AND f.dispense_as_written IN ('3','4','5','6')) END)
                THEN 'generic' ELSE 'brand' END AS drug_type
    FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
    LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
),
y AS (
    SELECT *, CASE WHEN basis = 'NADAC' THEN round(coalesce(nadac, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2)
                   ELSE round(coalesce(awp, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0) * CASE WHEN drug_type = 'generic' THEN 0.70 ELSE 0.83 END, 2) END AS contract,
              CASE WHEN basis = 'NADAC' THEN round(coalesce(nadac, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2)
                   ELSE round(coalesce(awp, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2) END AS list_cost,
              CASE WHEN claim_date_of_service < DATE '2025-04-01' THEN CASE WHEN basis = 'NADAC' THEN 8.00 ELSE 1.75 END
                   ELSE CASE WHEN basis = 'NADAC' THEN CASE WHEN coalesce(days_supply, 30) <= 60 THEN 8.50 ELSE 14.50 END ELSE 1.01 END END AS dfee_contract,
              coalesce(ingredient_cost_paid_resp, 0)::DECIMAL(18,0) / 100 AS ic,
              coalesce(dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100 AS dfee
    FROM x
),
g AS (
    SELECT CASE WHEN basis = 'NADAC' THEN 'NADAC' ELSE 'OTHER' END AS basis_group, drug_type, count(*) AS claims,
           sum(list_cost) AS lt, sum(ic) AS it, sum(contract) AS ct
    FROM y GROUP BY 1, 2
),
h AS (
    SELECT *, CAST(CASE WHEN lt = 0 THEN NULL ELSE round(100 * (1 - it / lt), 2) END AS DECIMAL(10,2)) AS actual_rate,
           CAST(CASE WHEN basis_group = 'NADAC' THEN 0 WHEN drug_type = 'generic' THEN 30 ELSE 17 END AS DECIMAL(10,2)) AS target_rate
    FROM g
)
SELECT basis_group, drug_type, claims, actual_rate, target_rate,
       CASE WHEN coalesce(actual_rate >= target_rate, false) THEN 'met' ELSE 'missed' END AS verdict,
       CAST(ct - it AS DECIMAL(18,2)) AS variance
FROM h
