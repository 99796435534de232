-- Brand or generic under the main invoice rule, drug version at noon of the service date.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, claim_date_of_service, bin_number, dispense_as_written,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
d AS (
    SELECT f.correlation_id, h.multi_source_code, h.name_type_code,
           row_number() OVER (PARTITION BY f.correlation_id
                              ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST,
                                       h.name_type_code NULLS LAST) AS rk
    FROM f JOIN drug_history h ON h.ndc = f.product_id AND h.valid_from <= f.probe AND f.probe < h.valid_to
)
SELECT f.correlation_id,
       CASE WHEN f.dispense_as_written = '5' OR d.multi_source_code = 'Y'
                 OR (f.claim_date_of_service >= DATE '2024-04-01' AND f.bin_number = '004872'
                     AND d.name_type_code = 'G') THEN 'generic' ELSE 'brand' END AS drug_type
FROM f LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
