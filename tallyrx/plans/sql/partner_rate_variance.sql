-- Alder Drug, BIN 610415, partner Lumen Savings, 2025 Q1: achieved discount per rate segment.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415' AND CAST(valid_from AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND valid_to > TIMESTAMP '2026-01-01 00:00:00' AND basis_of_reimbursement_determination_resp IN ('03', '07', '13') AND claim_date_of_service >= DATE '2024-07-01'),
ph0 AS (SELECT s.correlation_id, h.chain_code, h.chain_name,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (SELECT f0.* FROM f0 JOIN ph0 ON ph0.correlation_id = f0.correlation_id AND ph0.rk = 1 AND lower(trim(ph0.chain_name)) = 'alder drug'),
px AS (SELECT s.correlation_id, h.awp, h.wac, h.nadac, h.gpi_nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.wac NULLS LAST, h.nadac NULLS LAST, h.gpi_nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x0 AS (SELECT s.*, ph.chain_name, ph.chain_code, ph.state_abbreviation,
           CAST(coalesce(s.days_supply, 30) AS INTEGER) AS ds, s.basis_of_reimbursement_determination_resp AS code,
           c.partner AS cpartner, CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS rdt,
           CASE s.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS rbasis
    FROM f s
    LEFT JOIN (SELECT s.correlation_id, h.chain_code, h.chain_name, h.state_abbreviation,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to) ph ON ph.correlation_id = s.correlation_id AND ph.rk = 1
    LEFT JOIN (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to) d ON d.correlation_id = s.correlation_id AND d.rk = 1
    LEFT JOIN cardholders c ON c.cardholder_id = s.cardholder_id),
x AS (
    SELECT x.*, p.awp, p.wac, p.nadac, p.gpi_nadac FROM x0 x
    LEFT JOIN px p ON p.correlation_id = x.correlation_id AND p.rk = 1 WHERE lower(trim(x.cpartner)) = 'lumen savings'
),
y AS (SELECT *, round(coalesce(CASE WHEN rbasis = 'NADAC' THEN CASE WHEN nadac IS NOT NULL AND nadac <> 0 THEN nadac ELSE gpi_nadac END WHEN rbasis = 'AWP' THEN awp WHEN rbasis = 'WAC' THEN wac END, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2)::DECIMAL(18,2) AS full_cost FROM x),
cand AS (
    SELECT y.*, r.target_rate, r.dfer_target_rate, r.valid_from AS rvf, r.valid_to AS rvt,
           row_number() OVER (PARTITION BY y.correlation_id ORDER BY
               CASE WHEN lower(trim(coalesce(r.partner, ''))) = lower(trim(y.cpartner)) THEN 0
                    WHEN lower(trim(coalesce(r.partner, ''))) = '' THEN 1 ELSE 2 END,
               r.target_rate DESC, r.valid_from DESC) AS rk
    FROM y JOIN chain_rates r
      ON lower(trim(r.chain_name)) = lower(trim(y.chain_name)) AND r.bin_number = y.bin_number
     AND r.drug_type = y.rdt AND r.price_basis = y.rbasis
     AND r.valid_from <= CAST(y.claim_date_of_service AS TIMESTAMP) AND CAST(y.claim_date_of_service AS TIMESTAMP) < r.valid_to
     AND y.ds BETWEEN r.days_supply_from AND r.days_supply_to
     AND lower(trim(coalesce(r.partner, ''))) IN ('', lower(trim(coalesce(y.cpartner, ''))))
),
g AS (
    SELECT greatest(CAST(rvf AS DATE), DATE '2025-01-01') AS segment_start, least(CAST(rvt AS DATE), DATE '2025-03-31') AS segment_end,
           rdt AS drug_type, rbasis AS basis, target_rate, count(*) AS claims,
           CAST(sum(coalesce(ingredient_cost_paid_resp, 0)) / 100 AS DECIMAL(18,2)) AS ingredient_cost,
           CAST(sum(full_cost) AS DECIMAL(18,2)) AS full_cost,
           sum(coalesce(dfer_target_rate, 0) - coalesce(dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100) AS dgap
    FROM cand WHERE rk = 1 GROUP BY 1, 2, 3, 4, 5
),
v AS (
    SELECT *, CAST(CASE WHEN full_cost = 0 THEN 0 ELSE round_even((full_cost - ingredient_cost) * 100 / full_cost, 4) END AS DECIMAL(12,4)) AS actual_rate
    FROM g
),
lines AS (
    SELECT segment_start, segment_end, drug_type, basis, target_rate, claims, ingredient_cost, full_cost, actual_rate,
           CAST(round(full_cost * (actual_rate - target_rate) / 100, 2) AS DECIMAL(18,2)) AS variance,
           CAST(round(dgap, 2) AS DECIMAL(18,2)) AS dfee_variance
    FROM v
),
out AS (SELECT segment_start, segment_end, drug_type, basis, target_rate, claims, ingredient_cost, full_cost, actual_rate, variance FROM lines)
SELECT * FROM out
UNION ALL
SELECT DATE '2025-01-01', DATE '2025-03-31', 'exempt generic', '', NULL, 0, 0, 0, NULL, 0
WHERE NOT EXISTS (SELECT 1 FROM out WHERE drug_type = 'exempt generic')
