-- The B07 2025 Q2 state-aware reconciliation against its per-claim detail.
WITH f0 AS (
    SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe FROM claims
    WHERE fill_status = 'filled' AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'
      AND CAST(timezone('America/Chicago', timezone('UTC', valid_from)) AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
      AND CAST(timezone('America/Chicago', timezone('UTC', valid_to)) AS DATE) > DATE '2025-06-30'
),
ph AS (SELECT s.correlation_id, h.chain_code, h.chain_name, h.state_abbreviation,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f0 s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
p AS (SELECT s.correlation_id, h.awp,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST) AS rk
    FROM f0 s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f0.*, ph.chain_name, ph.state_abbreviation, p.awp, CAST(coalesce(f0.days_supply, 30) AS INTEGER) AS ds,
           CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE f0.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '07' THEN 'MAC' END AS sb,
           CASE f0.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS basis,
           CASE WHEN f0.claim_date_of_service < DATE '2025-06-12' THEN
                CASE f0.bin_number WHEN '610415' THEN 'legacy_direct' WHEN '017133' THEN 'legacy_marketplace' ELSE 'base' END
                WHEN f0.bin_number = '017133' THEN 'finder'
                WHEN f0.network_reimbursement_id IN ('INTPX', 'INTQR', '610415') THEN 'integrated'
                WHEN f0.network_reimbursement_id = 'LEGACY7' THEN 'legacy rental' ELSE 'base' END AS contract_name
    FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'B07'
    LEFT JOIN d ON d.correlation_id = f0.correlation_id AND d.rk = 1
    LEFT JOIN p ON p.correlation_id = f0.correlation_id AND p.rk = 1
),
c AS (
    SELECT x.correlation_id, r.target_rate, r.dfer_target_rate,
           row_number() OVER (PARTITION BY x.correlation_id ORDER BY CASE WHEN r.state_abbreviation = '' THEN 1 ELSE 0 END,
                              coalesce(r.target_rate, 0) DESC, coalesce(r.dfer_target_rate, 0) DESC) AS rk
    FROM x JOIN chain_rates r
      ON lower(trim(r.chain_name)) = lower(trim(x.chain_name)) AND r.bin_number = x.bin_number
     AND r.drug_type = x.drug_type AND r.price_basis = x.sb
     AND r.valid_from <= CAST(x.claim_date_of_service AS TIMESTAMP) AND CAST(x.claim_date_of_service AS TIMESTAMP) < r.valid_to
     AND (x.sb <> 'MAC' OR (r.days_supply_from <= x.ds AND x.ds <= r.days_supply_to))
     AND (r.state_abbreviation = '' OR r.state_abbreviation = x.state_abbreviation)
),
det AS (
    SELECT x.*, c.target_rate, c.dfer_target_rate,
           coalesce(x.ingredient_cost_paid_resp, 0)::DECIMAL(18,0) / 100 AS ic,
           coalesce(x.dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100 AS dfee,
           CAST(CASE WHEN x.basis = 'AWP' THEN round(coalesce(x.awp, 0)::DECIMAL(12,4) * coalesce(x.quantity_dispensed, 0), 2) ELSE 0 END AS DECIMAL(18,2)) AS full_cost
    FROM x LEFT JOIN c ON c.correlation_id = x.correlation_id AND c.rk = 1
),
summary AS (
    SELECT contract_name, drug_type, basis, target_rate, dfer_target_rate, count(*) AS claims,
           CAST(sum(ic) AS DECIMAL(18,2)) AS ingredient_cost, CAST(sum(full_cost) AS DECIMAL(18,2)) AS full_cost,
           sum(dfee) AS sdfee
    FROM det GROUP BY 1, 2, 3, 4, 5
),
summary_out AS (
    SELECT contract_name, drug_type, basis, target_rate, dfer_target_rate, claims, ingredient_cost, full_cost,
           CAST(CASE WHEN target_rate IS NULL OR full_cost = 0 THEN 0
                     ELSE round(full_cost - ingredient_cost - full_cost * target_rate / 100, 2) END AS DECIMAL(18,2)) AS rate_variance,
           CAST(CASE WHEN dfer_target_rate IS NULL THEN 0 ELSE round(dfer_target_rate * claims - sdfee, 2) END AS DECIMAL(18,2)) AS dfee_variance
    FROM summary
),
dd AS (
    SELECT ic, full_cost,
           CASE WHEN target_rate IS NULL OR full_cost = 0 THEN 0 ELSE round(full_cost - ic - full_cost * target_rate / 100, 2) END AS rv,
           CASE WHEN dfer_target_rate IS NULL THEN 0 ELSE round(dfer_target_rate - dfee, 2) END AS dv
    FROM det
),
s AS (SELECT sum(claims) AS c, sum(ingredient_cost) AS i, sum(full_cost) AS f, sum(rate_variance) AS r, sum(dfee_variance) AS d FROM summary_out),
t AS (SELECT count(*) AS c, sum(ic) AS i, sum(full_cost) AS f, sum(rv) AS r, sum(dv) AS d FROM dd),
m AS (
    SELECT 'claims' AS measure, s.c AS a, t.c AS b FROM s, t
    UNION ALL SELECT 'ingredient_cost', s.i, t.i FROM s, t
    UNION ALL SELECT 'full_cost', s.f, t.f FROM s, t
    UNION ALL SELECT 'rate_variance', s.r, t.r FROM s, t
    UNION ALL SELECT 'dfee_variance', s.d, t.d FROM s, t
)
SELECT measure, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS summary_total, CAST(coalesce(b, 0) AS DECIMAL(18,2)) AS detail_total,
       CASE WHEN measure = 'claims' THEN abs(coalesce(a, 0) - coalesce(b, 0)) = 0
            WHEN measure = 'rate_variance' THEN abs(coalesce(a, 0) - coalesce(b, 0)) <= 400
            ELSE abs(coalesce(a, 0) - coalesce(b, 0)) < 0.01 END AS passed
FROM m
