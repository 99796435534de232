-- Alder Drug, BIN 610415, partner Lumen Savings, 2024-10-01..2025-03-31 split by rate segment.
WITH f AS (
    SELECT DISTINCT c.*, lower(trim(h.partner)) AS cpartner, CAST(c.claim_date_of_service AS TIMESTAMP) AS dos
    FROM claims c JOIN cardholders h ON h.cardholder_id = c.cardholder_id
    WHERE c.fill_status = 'filled' AND c.bin_number = '610415'
      AND CAST(c.valid_from AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'
      AND c.valid_to = TIMESTAMP '2300-01-01 00:00:00' AND lower(trim(h.partner)) = 'lumen savings'
),
ph AS (
    SELECT f.correlation_id, h.chain_name, row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f JOIN pharmacy_history h ON h.npi = f.npi AND h.valid_from <= f.dos + INTERVAL 12 HOUR AND f.dos + INTERVAL 12 HOUR < h.valid_to
),
d AS (
    SELECT f.correlation_id, h.multi_source_code, row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.multi_source_code NULLS LAST) AS rk
    FROM f JOIN drug_history h ON h.ndc = f.product_id AND h.valid_from <= f.dos + INTERVAL 12 HOUR AND f.dos + INTERVAL 12 HOUR < h.valid_to
),
s AS (
    SELECT f.total_paid_response, r.target_rate, r.valid_from AS r_from, r.valid_to AS r_to,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY coalesce(trim(r.partner), '') = '', r.target_rate DESC, r.valid_from DESC) AS rk
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND lower(trim(ph.chain_name)) = 'alder drug'
    LEFT JOIN d ON d.correlation_id = f.correlation_id AND d.rk = 1
    JOIN chain_rates r ON lower(trim(r.chain_name)) = 'alder drug' AND r.bin_number = '610415'
     AND r.drug_type = CASE WHEN d.multi_source_code = 'Y' THEN 'generic' ELSE 'brand' END
     AND r.price_basis = CASE f.basis_of_reimbursement_determination_resp WHEN '03' THEN 'AWP' WHEN '07' THEN 'MAC' WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END
     AND r.valid_from <= f.dos AND f.dos < r.valid_to AND coalesce(f.days_supply, 30) BETWEEN r.days_supply_from AND r.days_supply_to
     AND lower(trim(coalesce(r.partner, ''))) IN ('', f.cpartner)
)
SELECT greatest(CAST(r_from AS DATE), DATE '2024-10-01') AS segment_start, least(CAST(r_to AS DATE), DATE '2025-03-31') AS segment_end,
       target_rate, count(*) AS claims, CAST(sum(-coalesce(total_paid_response, 0)) / 100 AS DECIMAL(18,2)) AS total_fee
FROM s WHERE rk = 1 GROUP BY 1, 2, 3
