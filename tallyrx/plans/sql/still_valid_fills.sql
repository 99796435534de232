-- Fills paid in March 2024 and not reversed by 2026-01-01.
SELECT DISTINCT correlation_id, authorization_number, valid_from, valid_to, claim_date_of_service
FROM claims
WHERE fill_status = 'filled' AND NOT lower(authorization_number) LIKE 'u%'
  AND CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND valid_to > TIMESTAMP '2026-01-01 00:00:00'
