-- Chain E05, BIN 610415, 2025 Q1: achieved discount off AWP, NADAC and MAC per drug type.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND CAST(valid_to AS DATE) > DATE '2025-03-31' AND bin_number = '610415'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'E05'),
d AS (SELECT s.correlation_id, h.is_otc, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.is_otc NULLS LAST, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
p AS (SELECT s.correlation_id, h.awp, h.nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, d.multi_source_code, p.awp, p.nadac,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '20' THEN 'NADAC' WHEN '07' THEN 'MAC' END AS basis
    FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
    LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
    WHERE f.basis_of_reimbursement_determination_resp IS DISTINCT FROM '04' AND NOT coalesce(d.is_otc, false)
),
y AS (
    SELECT *, CASE WHEN multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           round(CASE basis WHEN 'AWP' THEN awp WHEN 'NADAC' THEN nadac END::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2) AS lst
    FROM x WHERE basis IS NOT NULL AND (basis <> 'MAC' OR claim_date_of_service >= DATE '2025-01-01')
),
g AS (
    SELECT drug_type, basis, count(*) AS claims, CAST(sum(lst) AS DECIMAL(18,2)) AS list_total,
           CAST(sum(coalesce(ingredient_cost_paid_resp, 0)) / 100 AS DECIMAL(18,2)) AS ic_total
    FROM y GROUP BY 1, 2
)
SELECT *, CAST(CASE WHEN list_total IS NULL OR list_total = 0 THEN NULL ELSE round_even((list_total - ic_total) / list_total, 4) END AS DECIMAL(10,4)) AS discount
FROM g
