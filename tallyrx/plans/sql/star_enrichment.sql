-- Pharmacy, drug attributes, list prices and processing fee as of noon of the service date.
WITH f AS (
    SELECT DISTINCT correlation_id, npi, product_id, rx_id, valid_from,
           CASE WHEN bin_number IN ('610415', '004872') THEN bin_number ELSE '610415' END AS plist,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
ph AS (
    SELECT f.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f JOIN pharmacy_history h ON h.npi = f.npi AND h.valid_from <= f.probe AND f.probe < h.valid_to
),
d AS (
    SELECT f.correlation_id, h.multi_source_code, h.name_type_code, h.is_otc, h.nadac_is_generic, h.drug_name,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC,
               h.multi_source_code NULLS LAST, h.name_type_code NULLS LAST, h.is_otc NULLS LAST,
               h.nadac_is_generic NULLS LAST, h.drug_name NULLS LAST) AS rk
    FROM f JOIN drug_history h ON h.ndc = f.product_id AND h.valid_from <= f.probe AND f.probe < h.valid_to
),
pr AS (
    SELECT f.correlation_id, h.awp, h.wac, h.nadac, h.gpi_nadac,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST,
               h.wac NULLS LAST, h.nadac NULLS LAST, h.gpi_nadac NULLS LAST) AS rk
    FROM f JOIN price_history h ON h.price_bin = f.plist AND h.ndc = f.product_id
         AND h.valid_from <= f.probe AND f.probe < h.valid_to
),
fee AS (SELECT rx_id, valid_from, max(processor_fee) AS processor_fee FROM processing_fees GROUP BY 1, 2)
SELECT f.correlation_id, ph.chain_code, d.multi_source_code, d.name_type_code, d.is_otc, d.nadac_is_generic,
       d.drug_name, pr.awp, pr.wac, pr.nadac, pr.gpi_nadac, fee.processor_fee
FROM f
LEFT JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1
LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
LEFT JOIN pr ON pr.correlation_id = f.correlation_id AND pr.rk = 1
LEFT JOIN fee ON fee.rx_id = f.rx_id AND fee.valid_from = f.valid_from
