-- Chain G40, April 2025: BINs 610415 and 017133 side by side with the balance due.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
                 AND CAST(valid_to AS DATE) > DATE '2025-04-30' THEN 1
            WHEN valid_from < TIMESTAMP '2025-04-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND ((bin_number = '610415' AND claim_date_of_service >= DATE '2024-08-01') OR (bin_number = '017133' AND claim_date_of_service >= DATE '2025-03-31'))) WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type,
           CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC'
                       WHEN '20' THEN 'NADAC' ELSE 'OTHER' END AS basis,
           -f.sign * coalesce(f.total_paid_response, 0) AS fee_c
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'G40'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
),
dir AS (SELECT drug_type, basis, sum(sign) AS n, sum(fee_c) AS c FROM x WHERE bin_number = '610415' GROUP BY 1, 2),
mkt AS (SELECT drug_type, basis, sum(sign) AS n, sum(fee_c) AS c FROM x WHERE bin_number = '017133' GROUP BY 1, 2),
j AS (
    SELECT coalesce(dir.drug_type, mkt.drug_type) AS drug_type, coalesce(dir.basis, mkt.basis) AS basis,
           coalesce(dir.n, 0) AS cd, coalesce(dir.c, 0) AS fd, coalesce(mkt.n, 0) AS cm, coalesce(mkt.c, 0) AS fm
    FROM dir FULL OUTER JOIN mkt ON dir.drug_type = mkt.drug_type AND dir.basis = mkt.basis
)
SELECT drug_type, basis, CAST(cd AS BIGINT) AS claims_direct, CAST(fd / 100 AS DECIMAL(18,2)) AS fee_direct,
       CAST(cm AS BIGINT) AS claims_market, CAST(fm / 100 AS DECIMAL(18,2)) AS fee_market,
       CAST((SELECT sum(fd + fm) FROM j WHERE basis <> 'UNC') / 100 AS DECIMAL(18,2)) AS balance_due
FROM j
