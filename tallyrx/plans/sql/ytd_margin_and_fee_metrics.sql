-- Chain H09, BIN 610415, 2025 year to date: claims, admin fee and margin over NADAC against targets.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND CAST(valid_to AS DATE) > DATE '2025-12-31' AND bin_number = '610415' AND claim_date_of_service >= DATE '2025-01-01'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.is_otc,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.is_otc NULLS LAST) AS rk
    FROM f0 s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'H09'
      LEFT JOIN d ON d.correlation_id = f0.correlation_id AND d.rk = 1
      WHERE f0.basis_of_reimbursement_determination_resp IS DISTINCT FROM '04' AND NOT coalesce(d.is_otc, false)),
p AS (SELECT s.correlation_id, h.nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (SELECT f.*, p.nadac, (p.nadac IS NOT NULL AND p.nadac <> 0) AS hn FROM f LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1),
a AS (
    SELECT count(*) AS n, sum(-coalesce(total_paid_response, 0)::DECIMAL(18,0) / 100) AS fee,
           count(*) FILTER (WHERE hn) AS nn,
           sum(CASE WHEN hn THEN coalesce(ingredient_cost_paid_resp, 0)::DECIMAL(18,0) / 100 + coalesce(dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100
                    - round(nadac::DECIMAL(12,4) * coalesce(quantity_dispensed, 0), 2) END) AS margin
    FROM x
),
b AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE round_even(fee / n, 4) END AS afer,
                CASE WHEN nn = 0 THEN NULL ELSE round_even(margin / nn, 4) END AS anr FROM a)
SELECT 'claims' AS metric, CAST(n AS DECIMAL(18,4)) AS value FROM b
UNION ALL SELECT 'afer', CAST(afer AS DECIMAL(18,4)) FROM b
UNION ALL SELECT 'afer_gap', CAST(afer - 5.50 AS DECIMAL(18,4)) FROM b
UNION ALL SELECT 'anr', CAST(anr AS DECIMAL(18,4)) FROM b
UNION ALL SELECT 'anr_gap', CAST(anr - 7.50 AS DECIMAL(18,4)) FROM b
