-- Chain C22 2024 Q2 legacy matrix (service before 2024-09-03): drug type by three bands.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' AND CAST(valid_to AS DATE) > DATE '2024-06-30' AND claim_date_of_service < DATE '2024-09-03'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (
    SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'C22'
    WHERE NOT coalesce(f0.usual_and_customary_charge <= 400, false) AND NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f0.product_id
                   AND l.valid_from <= f0.probe AND f0.probe < l.valid_to)
      AND f0.basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'
),
d AS (SELECT s.correlation_id, h.nadac_is_generic, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.nadac_is_generic NULLS LAST, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
p AS (SELECT s.correlation_id, h.awp, h.nadac, h.gpi_nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST, h.gpi_nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, p.awp, p.nadac, p.gpi_nadac,
           coalesce(d.nadac_is_generic, false) OR (d.nadac_is_generic IS NULL AND d.multi_source_code = 'Y') AS gen,
           CAST(coalesce(f.days_supply, 30) AS INTEGER) AS ds
    FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
    LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
),
y AS (
    SELECT *, CASE WHEN gen THEN 'generic' ELSE 'brand' END AS drug_type,
           gen AND (nadac IS NOT NULL OR gpi_nadac IS NOT NULL) AS is_nadac,
           CASE WHEN ds <= 60 THEN '0-60' WHEN ds <= 120 THEN '61-120' ELSE '121+' END AS band,
           coalesce(CASE WHEN nadac IS NOT NULL AND nadac <> 0 THEN nadac ELSE gpi_nadac END, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0) AS next,
           coalesce(awp, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0) AS aext,
           coalesce(ingredient_cost_paid_resp, 0)::DECIMAL(18,0) / 100 AS ic,
           coalesce(dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100 AS dfee
    FROM x
),
g AS (
    SELECT drug_type, band, count(*) AS claims,
           coalesce(sum(CASE WHEN is_nadac THEN next - ic END), 0) AS nv,
           coalesce(sum(CASE WHEN NOT is_nadac THEN aext END), 0) AS aw,
           coalesce(sum(CASE WHEN NOT is_nadac THEN ic END), 0) AS awic,
           sum(CASE WHEN is_nadac THEN CASE band WHEN '0-60' THEN 8.50 WHEN '61-120' THEN 15 ELSE 40 END ELSE 1.01 END - dfee) AS dv,
           sum(-coalesce(total_paid_response, 0)::DECIMAL(18,0) / 100) AS fee
    FROM y GROUP BY 1, 2
),
o AS (
    SELECT drug_type, band, claims, CAST(round(nv, 2) AS DECIMAL(18,2)) AS nadac_variance,
           CAST(round(CASE WHEN aw = 0 THEN 0 ELSE aw - awic - aw * CASE WHEN drug_type = 'generic' THEN 0.20 ELSE 0.135 END END, 2) AS DECIMAL(18,2)) AS awp_variance,
           CAST(round(dv, 2) AS DECIMAL(18,2)) AS dfee_variance,
           CAST(round_even(fee / claims, 4) AS DECIMAL(18,4)) AS afer
    FROM g
)
SELECT drug_type, band, claims, nadac_variance, awp_variance, dfee_variance,
       CAST(nadac_variance + awp_variance + dfee_variance AS DECIMAL(18,2)) AS total_variance, afer FROM o
