-- Invoice of chain C22, March 2024, basis by NADAC availability; low-price and $4 claims out.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
d AS (SELECT s.correlation_id, h.multi_source_code, h.nadac_is_generic,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST, h.nadac_is_generic NULLS LAST) AS rk
    FROM f s JOIN drug_history h ON h.ndc = s.product_id AND h.valid_from <= s.probe AND s.probe < h.valid_to),
p AS (SELECT s.correlation_id, h.awp, h.nadac, h.gpi_nadac,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST, h.nadac NULLS LAST, h.gpi_nadac NULLS LAST) AS rk
    FROM f s JOIN price_history h ON h.price_bin = '610415' AND h.ndc = s.product_id
         AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT f.*, d.multi_source_code, d.nadac_is_generic AS nig, p.awp, p.nadac, p.gpi_nadac,
           CASE WHEN (d.nadac_is_generic AND p.nadac IS NOT NULL) OR (d.nadac_is_generic IS NULL AND p.gpi_nadac IS NOT NULL)
                THEN 'NADAC' ELSE 'AWP' END AS basis
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'C22'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
    LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
    WHERE NOT coalesce(f.usual_and_customary_charge <= 400, false) AND NOT EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f.product_id
                   AND l.valid_from <= f.probe AND f.probe < l.valid_to)
)
SELECT CASE WHEN basis = 'NADAC' OR multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END AS drug_type, basis,
       CAST(sum(sign) AS BIGINT) AS net_claims,
       CAST(sum(CASE WHEN basis_of_reimbursement_determination_resp = '04' THEN 0 ELSE -sign * coalesce(total_paid_response, 0) END) / 100 AS DECIMAL(18,2)) AS fee,
       CAST(round(sum(sign * coalesce(awp, 0) * coalesce(quantity_dispensed, 0)), 2) AS DECIMAL(18,2)) AS awp_total
FROM x GROUP BY 1, 2
