-- State-specific rate over the blank-state default, AWP and MAC claims only.
WITH f AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'),
ph AS (SELECT s.correlation_id, h.chain_code, h.chain_name, h.state_abbreviation,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.correlation_id, f.bin_number, f.claim_date_of_service, CAST(coalesce(f.days_supply, 30) AS INTEGER) AS ds,
           ph.chain_name, ph.state_abbreviation,
           CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS rdt,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '07' THEN 'MAC' END AS sb
    FROM f LEFT JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
),
c AS (
    SELECT x.correlation_id, r.target_rate, r.dfer_target_rate, r.state_abbreviation AS rate_state,
           row_number() OVER (PARTITION BY x.correlation_id ORDER BY CASE WHEN r.state_abbreviation = '' THEN 1 ELSE 0 END,
                              coalesce(r.target_rate, 0) DESC, coalesce(r.dfer_target_rate, 0) DESC) AS rk
    FROM x JOIN chain_rates r
      ON lower(trim(r.chain_name)) = lower(trim(x.chain_name)) AND r.bin_number = x.bin_number
     AND r.drug_type = x.rdt AND r.price_basis = x.sb
     AND r.valid_from <= CAST(x.claim_date_of_service AS TIMESTAMP) AND CAST(x.claim_date_of_service AS TIMESTAMP) < r.valid_to
     AND (x.sb <> 'MAC' OR (r.days_supply_from <= x.ds AND x.ds <= r.days_supply_to))
     AND (r.state_abbreviation = '' OR r.state_abbreviation = x.state_abbreviation)
)
SELECT x.correlation_id, c.target_rate, c.dfer_target_rate, c.rate_state
FROM x LEFT JOIN c ON c.correlation_id = x.correlation_id AND c.rk = 1
