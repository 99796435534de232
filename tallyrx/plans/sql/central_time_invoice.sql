-- Fills-only invoice of chain B07, March 2024 on America/Chicago time.
WITH f AS (
    SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
      AND CAST(timezone('America/Chicago', timezone('UTC', valid_from)) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
      AND CAST(timezone('America/Chicago', timezone('UTC', valid_to)) AS DATE) > DATE '2024-03-31'
),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           coalesce(basis_of_reimbursement_determination_resp = '04', false) AS unc
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'B07'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
)
SELECT drug_type, 'AWP' AS basis, count(*) AS claims, count(*) FILTER (WHERE NOT unc) AS paid_claims,
       CAST(coalesce(sum(CASE WHEN NOT unc THEN coalesce(ingredient_cost_paid_resp, 0) END), 0) / 100 AS DECIMAL(18,2)) AS ingredient_cost,
       CAST(coalesce(sum(CASE WHEN NOT unc THEN -coalesce(total_paid_response, 0) END), 0) / 100 AS DECIMAL(18,2)) AS fee
FROM x GROUP BY drug_type
