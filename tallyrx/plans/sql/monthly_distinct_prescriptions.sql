-- Distinct prescriptions and cardholders per service month, fills outliving their pay month.
SELECT date_trunc('month', claim_date_of_service)::DATE AS month_start,
       count(DISTINCT {'d': claim_date_of_service, 'n': npi, 'r': prescription_reference_number,
                       'f': fill_number}) AS prescriptions,
       count(DISTINCT cardholder_id) AS cardholders
FROM claims
WHERE fill_status = 'filled'
  AND valid_to >= CAST(date_trunc('month', valid_from) + INTERVAL 1 MONTH AS TIMESTAMP)
GROUP BY 1
