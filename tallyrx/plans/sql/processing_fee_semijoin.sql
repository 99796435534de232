-- Fee rows of chain A14's claims filled or reversed in March 2024, nulls as 0.
WITH f AS (
    SELECT DISTINCT correlation_id, rx_id, valid_from, npi,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
      AND (CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
           OR CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
),
ph AS (
    SELECT f.*, h.chain_code,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f JOIN pharmacy_history h ON h.npi = f.npi AND h.valid_from <= f.probe AND f.probe < h.valid_to
),
k AS (SELECT DISTINCT rx_id, valid_from FROM ph WHERE rk = 1 AND chain_code = 'A14')
SELECT DISTINCT p.rx_id, p.valid_from,
       coalesce(p.pbm_fee, 0)::DECIMAL(10,2) AS pbm_fee, coalesce(p.erx_fee, 0)::DECIMAL(10,2) AS erx_fee,
       coalesce(p.processor_fee, 0)::DECIMAL(10,2) AS processor_fee
FROM (SELECT DISTINCT * FROM processing_fees) p JOIN k ON k.rx_id = p.rx_id AND k.valid_from = p.valid_from
