-- March 2024 B1 rows without a B2 event in the month, plus B2 events not answered S.
WITH p AS (
    SELECT DISTINCT * FROM claims
    WHERE CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
)
SELECT correlation_id, authorization_number, 'fill' AS kind, valid_from FROM p f
WHERE transaction_code = 'B1'
  AND NOT EXISTS (SELECT 1 FROM p r WHERE r.transaction_code = 'B2'
                  AND r.fill_correlation_id = f.correlation_id)
UNION ALL
SELECT correlation_id, authorization_number, 'reversal', valid_from FROM p
WHERE transaction_code = 'B2' AND transaction_response_status IS DISTINCT FROM 'S'
