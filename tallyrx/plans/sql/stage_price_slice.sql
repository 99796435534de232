-- Price versions a March 2024 claim window can touch.
WITH t AS (
    SELECT min(claim_date_of_service) AS lo, max(claim_date_of_service) AS hi FROM claims
    WHERE fill_status = 'filled'
      AND (CAST(valid_from AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
           OR CAST(valid_to AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
)
SELECT DISTINCT p.price_bin, p.ndc, p.awp, p.wac, p.nadac, p.gpi_nadac, p.valid_from, p.valid_to
FROM price_history p, t
WHERE p.valid_to > CAST(t.lo - INTERVAL 1 DAY AS TIMESTAMP) AND p.valid_from < CAST(t.hi + INTERVAL 1 DAY AS TIMESTAMP)
