-- Chain C22 2024: admin fee per non-excluded claim against 4.50.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND CAST(valid_to AS DATE) > DATE '2024-12-31'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (
    SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'C22'
    WHERE NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f0.product_id
                   AND l.valid_from <= f0.probe AND f0.probe < l.valid_to) AND f0.basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'
      AND NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'excluded' AND l.ndc = f0.product_id
                      AND l.valid_from <= f0.probe AND f0.probe < l.valid_to)
),
a AS (SELECT count(*) AS claims, CAST(coalesce(sum(-coalesce(total_paid_response, 0)), 0)::DECIMAL(18,0) / 100 AS DECIMAL(18,2)) AS total_fee FROM f),
b AS (SELECT *, CAST(CASE WHEN claims = 0 THEN NULL ELSE round_even(total_fee / claims, 6) END AS DECIMAL(18,6)) AS fee_per_claim FROM a)
SELECT claims, total_fee, fee_per_claim, CAST(fee_per_claim - 4.50 AS DECIMAL(18,6)) AS gap,
       CAST(round_even((fee_per_claim - 4.50) * claims, 2) AS DECIMAL(18,2)) AS gap_total
FROM b
