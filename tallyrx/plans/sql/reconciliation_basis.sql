-- Basis the contract says should apply: UNC, NADAC when a non-zero NADAC exists, else AWP.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, basis_of_reimbursement_determination_resp AS code,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
p AS (
    SELECT f.correlation_id, h.awp, h.nadac,
           row_number() OVER (PARTITION BY f.correlation_id
                              ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST) AS rk
    FROM f JOIN price_history h ON h.price_bin = '610415' AND h.ndc = f.product_id
         AND h.valid_from <= f.probe AND f.probe < h.valid_to
)
SELECT f.correlation_id,
       CASE WHEN f.code = '04' OR (p.nadac IS NULL AND p.awp IS NULL) THEN 'UNC'
            WHEN p.nadac IS NOT NULL AND p.nadac <> 0 THEN 'NADAC'
            ELSE 'AWP' END AS recon_basis
FROM f LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
