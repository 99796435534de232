-- First reason a claim is left out: UNC, then OTC, then the excluded list.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, basis_of_reimbursement_determination_resp AS code,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
d AS (
    SELECT f.correlation_id, h.is_otc,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.is_otc NULLS LAST) AS rk
    FROM f JOIN drug_history h ON h.ndc = f.product_id AND h.valid_from <= f.probe AND f.probe < h.valid_to
),
r AS (
    SELECT f.correlation_id,
           CASE WHEN f.code = '04' THEN 'UNC'
                WHEN coalesce(d.is_otc, false) THEN 'OTC'
                WHEN EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'excluded' AND l.ndc = f.product_id
                             AND l.valid_from <= f.probe AND f.probe < l.valid_to) THEN 'LIST'
           END AS reason
    FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
)
SELECT correlation_id, reason, reason IS NOT NULL AS is_excluded FROM r
