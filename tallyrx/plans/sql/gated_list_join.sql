-- Exempt list on the direct BIN only, specialty list on the portal BIN only.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, bin_number,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
)
SELECT correlation_id,
       bin_number = '610415' AND EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'exempt'
            AND l.ndc = f.product_id AND l.valid_from <= f.probe AND f.probe < l.valid_to) AS is_exempt,
       bin_number = '004872' AND EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'specialty'
            AND l.ndc = f.product_id AND l.valid_from <= f.probe AND f.probe < l.valid_to) AS is_specialty
FROM f
