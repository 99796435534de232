-- Fills paid in March 2024 on America/Chicago wall-clock time, alive after the month.
WITH f AS (
    SELECT DISTINCT correlation_id, authorization_number, claim_date_of_service,
           timezone('America/Chicago', timezone('UTC', valid_from)) AS local_paid_time,
           timezone('America/Chicago', timezone('UTC', valid_to)) AS local_end
    FROM claims
    WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
)
SELECT correlation_id, authorization_number, local_paid_time, claim_date_of_service
FROM f
WHERE CAST(local_paid_time AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND CAST(local_end AS DATE) > DATE '2024-03-31'
