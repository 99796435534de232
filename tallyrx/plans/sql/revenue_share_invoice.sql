-- Chain J63, BIN 610415, 2024-03-01..15: fee and revenue share per NCPDP plus a total.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-15' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415') WHERE sign IS NOT NULL),
ph AS (SELECT s.correlation_id, h.chain_code, h.ncpdp,
           row_number() OVER (PARTITION BY s.correlation_id ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM f s JOIN pharmacy_history h ON h.npi = s.npi AND h.valid_from <= s.probe AND s.probe < h.valid_to),
x AS (
    SELECT ph.ncpdp, f.sign, -f.sign * coalesce(f.total_paid_response, 0) AS fee_c,
           f.sign * ((greatest(abs(coalesce(f.total_paid_response, 0)) - 500, 0) + 1) // 2) AS share_c
    FROM f JOIN ph ON ph.correlation_id = f.correlation_id AND ph.rk = 1 AND ph.chain_code = 'J63'
),
l AS (SELECT ncpdp, sum(sign) AS n, sum(fee_c) AS fc, sum(share_c) AS sc FROM x GROUP BY ncpdp
      UNION ALL SELECT 'Total', sum(sign), sum(fee_c), sum(share_c) FROM x)
SELECT ncpdp, CAST(coalesce(n, 0) AS BIGINT) AS net_claims, CAST(coalesce(fc, 0) / 100 AS DECIMAL(18,2)) AS fee,
       CAST(coalesce(sc, 0) / 100 AS DECIMAL(18,2)) AS share,
       CAST((coalesce(fc, 0) - coalesce(sc, 0)) / 100 AS DECIMAL(18,2)) AS fee_after_share
FROM l
