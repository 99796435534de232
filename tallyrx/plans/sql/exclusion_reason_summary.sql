-- Chain C22 March 2024 excluded claims per reason with the cash-price gap and a total.
WITH f0 AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f0 s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
f AS (SELECT f0.* FROM f0 JOIN ph ON ph.correlation_id = f0.correlation_id AND ph.rk = 1 AND ph.chain_code = 'C22'),
r AS (
    SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f.product_id
                   AND l.valid_from <= f.probe AND f.probe < l.valid_to) THEN 'four_dollar' WHEN basis_of_reimbursement_determination_resp = '04' THEN 'UNC'
                     ELSE (SELECT min(trim(regexp_replace(l.reason, '^[A-Za-z0-9]{3}-', ''))) FROM drug_lists l WHERE l.list_name = 'excluded' AND l.ndc = f.product_id AND l.valid_from <= f.probe AND f.probe < l.valid_to) END AS reason
    FROM f
),
l AS (
    SELECT reason, CAST(sum(sign) AS BIGINT) AS net_claims,
           CAST(sum(sign * (coalesce(usual_and_customary_charge, 0) - (coalesce(patient_pay_resp, 0)
                - coalesce(percentage_sales_tax_amount_paid, 0)))) / 100 AS DECIMAL(18,2)) AS unc_gap
    FROM r WHERE reason IS NOT NULL GROUP BY reason
)
SELECT * FROM l
UNION ALL SELECT 'Total', CAST(coalesce(sum(net_claims), 0) AS BIGINT), CAST(coalesce(sum(unc_gap), 0) AS DECIMAL(18,2)) FROM l
