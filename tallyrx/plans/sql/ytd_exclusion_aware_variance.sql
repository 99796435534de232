-- Chain C22 2024 year to date (service from 2024-09-03, BIN 610415): non-excluded variance per group with a total.
WITH f0 AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND CAST(valid_to AS DATE) > DATE '2024-12-31' AND bin_number = '610415' AND claim_date_of_service >= DATE '2024-09-03'),
ph0 AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f1 AS (SELECT f0.* FROM f0 JOIN ph0 ON ph0.correlation_id = f0.correlation_id AND ph0.rk = 1 AND ph0.chain_code = 'C22'),
f2 AS (SELECT *, row_number() OVER (PARTITION BY authorization_number ORDER BY valid_from, correlation_id) AS ark FROM f1),
f AS (
    SELECT * EXCLUDE (ark) FROM f2 WHERE ark = 1
      AND NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f2.product_id
                   AND l.valid_from <= f2.probe AND f2.probe < l.valid_to) AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'
      AND NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'excluded' AND l.ndc = f2.product_id
                      AND l.valid_from <= f2.probe AND f2.probe < l.valid_to)
),
dd AS (SELECT s.correlation_id, h.multi_source_code, h.nadac_is_generic,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST, h.nadac_is_generic NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
px AS (SELECT s.correlation_id, h.awp, h.wac, h.nadac, h.gpi_nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.wac NULLS LAST, h.nadac NULLS LAST, h.gpi_nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (SELECT s.*, ph.chain_name, ph.chain_code, ph.state_abbreviation,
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
br AS (SELECT correlation_id, target_rate, dfer_target_rate, admin_fee_rate, rate_partner FROM (
        SELECT s.correlation_id, r.target_rate, r.dfer_target_rate, r.admin_fee_rate, r.partner AS rate_partner,
               row_number() OVER (PARTITION BY s.correlation_id ORDER BY
                   CASE WHEN lower(trim(coalesce(r.partner, ''))) = lower(trim(s.cpartner)) THEN 0
                        WHEN lower(trim(coalesce(r.partner, ''))) = '' THEN 1 ELSE 2 END,
                   coalesce(r.target_rate, 0) DESC, coalesce(r.dfer_target_rate, 0) DESC,
                   coalesce(r.admin_fee_rate, 0) DESC, coalesce(r.partner, '')) AS rk
        FROM x s JOIN chain_rates r
          ON lower(trim(r.chain_name)) = lower(trim(s.chain_name)) AND r.bin_number = s.bin_number
         AND r.drug_type = s.rdt AND r.price_basis = s.rbasis
         AND r.valid_from <= CAST(s.claim_date_of_service AS TIMESTAMP)
         AND CAST(s.claim_date_of_service AS TIMESTAMP) <= r.valid_to
         AND r.days_supply_from <= s.ds AND s.ds <= r.days_supply_to
        WHERE s.code IS DISTINCT FROM '04') WHERE rk = 1
    UNION ALL
    SELECT correlation_id, 0, 0, 0, NULL FROM x WHERE code = '04'),
rated0 AS (
    SELECT x.*, br.target_rate, br.dfer_target_rate, br.admin_fee_rate, br.rate_partner,
           p.awp, p.wac, p.nadac, p.gpi_nadac
    FROM x JOIN br ON br.correlation_id = x.correlation_id
    LEFT JOIN px p ON p.correlation_id = x.correlation_id AND p.rk = 1
),
rated1 AS (SELECT *, CASE WHEN basis_of_reimbursement_determination_resp = '04' OR (nadac IS NULL AND awp IS NULL) THEN 'UNC' WHEN nadac IS NOT NULL AND nadac <> 0 THEN 'NADAC' ELSE 'AWP' END AS recon_basis FROM rated0),
rated AS (SELECT *, CASE WHEN recon_basis = 'UNC' THEN coalesce(usual_and_customary_charge, 0)::DECIMAL(18,0) / 100 ELSE round(coalesce(CASE WHEN recon_basis = 'NADAC' THEN CASE WHEN nadac IS NOT NULL AND nadac <> 0 THEN nadac ELSE gpi_nadac END WHEN recon_basis = 'AWP' THEN awp WHEN recon_basis = 'WAC' THEN wac END, 0) * coalesce(quantity_dispensed, 0), 2) END::DECIMAL(18,2) AS full_cost, CASE WHEN recon_basis = 'UNC' THEN coalesce(usual_and_customary_charge, 0)::DECIMAL(18,0) / 100 ELSE round(coalesce(CASE WHEN recon_basis = 'NADAC' THEN CASE WHEN nadac IS NOT NULL AND nadac <> 0 THEN nadac ELSE gpi_nadac END WHEN recon_basis = 'AWP' THEN awp WHEN recon_basis = 'WAC' THEN wac END, 0)::DECIMAL(12,4) * coalesce(quantity_dispensed, 0) * (100 - coalesce(target_rate, 0))::DECIMAL(8,3) / 100, 2) END::DECIMAL(18,2) AS contracted_cost FROM rated1),
z AS (
    SELECT r.*, dd.nadac_is_generic AS nig, dd.multi_source_code AS msc2,
           (r.nadac IS NOT NULL AND r.nadac <> 0) AS hn
    FROM rated r LEFT JOIN dd ON dd.correlation_id = r.correlation_id AND dd.rk = 1
),
l AS (
    SELECT CASE WHEN (coalesce(nig, false) AND hn) OR (NOT hn AND msc2 = 'Y') THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE WHEN ds BETWEEN 1 AND 30 THEN '1-30' WHEN ds BETWEEN 31 AND 90 THEN '31-90' ELSE '90+' END AS band,
           recon_basis, CAST(target_rate AS DECIMAL(7,3)) AS target_rate, count(*) AS claims,
           CAST(round(sum(coalesce(ingredient_cost_paid_resp, 0)::DECIMAL(18,0) / 100) - sum(full_cost * (100 - target_rate) / 100), 2) AS DECIMAL(18,2)) AS ic_variance,
           CAST(round(sum(coalesce(dispensing_fee_paid_resp, 0)::DECIMAL(18,0) / 100) - sum(coalesce(dfer_target_rate, 0)), 2) AS DECIMAL(18,2)) AS dfee_variance
    FROM z GROUP BY 1, 2, 3, 4
),
l2 AS (SELECT *, CAST(ic_variance + dfee_variance AS DECIMAL(18,2)) AS total_variance FROM l)
SELECT * FROM l2
UNION ALL
SELECT 'Total', NULL, NULL, NULL, CAST(coalesce(sum(claims), 0) AS BIGINT), CAST(coalesce(sum(ic_variance), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(dfee_variance), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(total_variance), 0) AS DECIMAL(18,2)) FROM l2
