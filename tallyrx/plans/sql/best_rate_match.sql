-- One rate row per claim: own partner, blank partner, others; highest rate.
WITH f AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'),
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
    SELECT correlation_id, 0, 0, 0, NULL FROM x WHERE code = '04')
SELECT correlation_id, CAST(target_rate AS DECIMAL(7,3)) AS target_rate,
       CAST(dfer_target_rate AS DECIMAL(9,4)) AS dfer_target_rate,
       CAST(admin_fee_rate AS DECIMAL(9,4)) AS admin_fee_rate, rate_partner
FROM br
