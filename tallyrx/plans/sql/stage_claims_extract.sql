-- Chain A14's cleaned March 2024 claims: period fills and prior-period reversals.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to)
SELECT f.authorization_number, f.rx_id, f.correlation_id, f.npi, ph.chain_code, f.bin_number, f.product_id,
       f.claim_date_of_service, f.valid_from, f.valid_to, CAST(coalesce(f.days_supply, 30) AS INTEGER) AS days_supply,
       CAST(coalesce(f.quantity_dispensed, 0) AS DECIMAL(12,4)) AS quantity_dispensed,
       f.basis_of_reimbursement_determination_resp AS basis_code,
       coalesce(f.total_paid_response, 0) AS total_paid_response,
       coalesce(f.ingredient_cost_paid_resp, 0) AS ingredient_cost_paid_resp,
       coalesce(f.dispensing_fee_paid_resp, 0) AS dispensing_fee_paid_resp,
       coalesce(f.usual_and_customary_charge, 0) AS usual_and_customary_charge,
       CASE WHEN f.sign = 1 THEN 'fill' ELSE 'reversal' END AS leg, DATE '2024-03-01' AS period_start
FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'A14'
