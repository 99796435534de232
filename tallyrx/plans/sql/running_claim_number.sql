-- Running number of non-UNC, non-penny March 2024 claims on BIN 610415, per leg.
WITH s AS (
    SELECT DISTINCT *, CASE
        WHEN CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
             AND CAST(valid_to AS DATE) > DATE '2024-03-31' THEN 'fill'
        WHEN valid_from < TIMESTAMP '2024-03-01 00:00:00'
             AND CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN 'reversal'
        END AS leg
    FROM claims
    WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%' AND bin_number = '610415'
      AND basis_of_reimbursement_determination_resp IS DISTINCT FROM '04'
      AND NOT coalesce(usual_and_customary_charge - (coalesce(ingredient_cost_paid_resp, 0)
              + coalesce(dispensing_fee_paid_resp, 0) - coalesce(total_paid_response, 0)) = 1, false)
)
SELECT correlation_id, leg, rn AS running_number, rn > 15000 AS past_tier FROM (
    SELECT correlation_id, leg, row_number() OVER (PARTITION BY leg ORDER BY
        CASE WHEN leg = 'fill' THEN valid_from ELSE valid_to END, correlation_id) AS rn
    FROM s WHERE leg IS NOT NULL)
