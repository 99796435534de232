-- Penny fills and partially paid claims, in integer cents.
SELECT DISTINCT correlation_id,
       coalesce(usual_and_customary_charge - (coalesce(ingredient_cost_paid_resp, 0)
                + coalesce(dispensing_fee_paid_resp, 0) - coalesce(total_paid_response, 0)) = 1, false) AS is_penny,
       coalesce(usual_and_customary_charge - coalesce(patient_pay_resp, 0) <= 1, false) AS is_partially_paid
FROM claims WHERE fill_status = 'filled'
