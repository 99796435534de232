-- Fills, reversals and net fee per month and chain, January 2023 to December 2025.
WITH f AS (SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'),
ph AS (SELECT s.correlation_id, h.chain_code,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
c AS (SELECT f.*, ph.chain_code AS chain FROM f LEFT JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1),
mo AS (SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS e FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
ev AS (
    SELECT mo.s AS month_start, c.chain, 1 AS sign, -coalesce(c.total_paid_response, 0) AS fee_c FROM c JOIN mo
      ON CAST(c.valid_from AS DATE) BETWEEN mo.s AND mo.e AND CAST(c.valid_to AS DATE) > mo.e
    UNION ALL
    SELECT mo.s, c.chain, -1, -coalesce(c.total_paid_response, 0) FROM c JOIN mo
      ON c.valid_from < CAST(mo.s AS TIMESTAMP) AND CAST(c.valid_to AS DATE) BETWEEN mo.s AND mo.e
)
SELECT month_start, chain AS chain_code, count(*) FILTER (WHERE sign = 1) AS fills,
       count(*) FILTER (WHERE sign = -1) AS reversals, CAST(sum(sign) AS BIGINT) AS net_claims,
       CAST(sum(sign * fee_c) / 100 AS DECIMAL(18,2)) AS net_fee
FROM ev GROUP BY 1, 2
