-- March 2024 fills whose billed basis differs from the reconciliation basis.
WITH f AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
p AS (SELECT s.correlation_id, h.awp, h.nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
b AS (
    SELECT f.correlation_id, CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS billed_basis,
           CASE WHEN f.basis_of_reimbursement_determination_resp = '04' OR (p.nadac IS NULL AND p.awp IS NULL) THEN 'UNC'
                WHEN p.nadac IS NOT NULL AND p.nadac <> 0 THEN 'NADAC' ELSE 'AWP' END AS recon_basis
    FROM f LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
)
SELECT * FROM b WHERE billed_basis IS DISTINCT FROM recon_basis
