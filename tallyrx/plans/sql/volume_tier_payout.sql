-- Tiered payout on BIN 610415 for March 2024, tier 15,000 net non-penny claims.
WITH f AS (SELECT * FROM (
        SELECT DISTINCT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe, CASE
            WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
                 AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 1
            WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
                 AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN -1 END AS sign
        FROM claims WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415' AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04') WHERE sign IS NOT NULL),
fee AS (SELECT rx_id, valid_from, max(processor_fee) AS processor_fee FROM processing_fees GROUP BY 1, 2),
x AS (
    SELECT f.*, coalesce(f.usual_and_customary_charge - (coalesce(ingredient_cost_paid_resp, 0) + coalesce(dispensing_fee_paid_resp, 0) - coalesce(total_paid_response, 0)) = 1, false) AS penny,
           CAST(-coalesce(f.total_paid_response, 0) AS DECIMAL(18,0)) / 100 - coalesce(fee.processor_fee, 0) AS profit
    FROM f LEFT JOIN fee ON fee.rx_id = f.rx_id AND fee.valid_from = f.valid_from
),
n AS (SELECT *, row_number() OVER (ORDER BY valid_from, correlation_id) AS rn FROM x WHERE sign = 1 AND NOT penny),
s AS (
    SELECT coalesce(sum(sign) FILTER (WHERE NOT penny), 0) AS nn,
           coalesce(sum(sign) FILTER (WHERE penny), 0) AS np,
           coalesce(sum(sign * profit) FILTER (WHERE penny), 0) AS pp,
           coalesce(sum(profit) FILTER (WHERE NOT penny AND sign = -1), 0) AS rp,
           (SELECT coalesce(sum(profit), 0) FROM n WHERE rn > 15000) AS fp
    FROM x
)
SELECT CAST(nn AS BIGINT) AS net_claims, CAST(np AS BIGINT) AS penny_claims, CAST(pp AS DECIMAL(18,2)) AS penny_profit,
       CAST(round(CASE WHEN nn <= 15000 THEN 4.50 * nn
                       ELSE 67500 + 0.5 * pp + greatest(0.5 * (fp - rp), 3.00 * (nn - 15000)) END, 2) AS DECIMAL(18,2)) AS payout
FROM s
