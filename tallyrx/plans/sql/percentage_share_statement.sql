-- Half of the signed fee on non-excluded claims, March 2024, service from 2023-01-02.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND claim_date_of_service >= DATE '2023-01-02') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code, h.is_in_network,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (SELECT f.* FROM f LEFT JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1
      WHERE f.basis_of_reimbursement_determination_resp IS DISTINCT FROM '04' AND ph.is_in_network IS DISTINCT FROM false)
SELECT CAST(coalesce(sum(sign), 0) AS BIGINT) AS net_claims,
       CAST(coalesce(sum(-sign * coalesce(total_paid_response, 0)), 0) / 100 AS DECIMAL(18,2)) AS total_fee,
       CAST(round(coalesce(sum(-sign * coalesce(total_paid_response, 0)), 0)::DECIMAL(18,0) / 200, 2) AS DECIMAL(18,2)) AS payout
FROM x
