-- Pharmacy version at noon of the service date; latest start wins, then smallest chain code.
WITH f AS (
    SELECT DISTINCT correlation_id, npi, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
p AS (
    SELECT f.correlation_id, h.chain_code, h.chain_name, h.state_abbreviation, h.is_in_network,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.chain_code,
                              h.chain_name NULLS LAST, h.state_abbreviation NULLS LAST,
                              h.is_in_network NULLS LAST) AS rk
    FROM f JOIN pharmacy_history h ON h.npi = f.npi AND h.valid_from <= f.probe AND f.probe < h.valid_to
)
SELECT f.correlation_id, f.npi, p.chain_code, p.chain_name, p.state_abbreviation, p.is_in_network
FROM f LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
