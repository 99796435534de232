-- Cash-price, fee-paying or non-paying, per fill row.
SELECT DISTINCT correlation_id,
       CASE WHEN basis_of_reimbursement_determination_resp = '04' THEN 'unc'
            WHEN total_paid_response < 0 THEN 'non_unc_remunerative'
            ELSE 'non_unc_non_remunerative' END AS transaction_type
FROM claims WHERE fill_status = 'filled'
