-- Prices whose version starts by max(service date, 2021-06-01) noon and ends after service noon.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id,
           CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS t,
           CAST(greatest(claim_date_of_service, DATE '2021-06-01') AS TIMESTAMP) + INTERVAL 12 HOUR AS t_low
    FROM claims WHERE fill_status = 'filled'
),
p AS (
    SELECT f.correlation_id, h.awp, h.wac, h.nadac,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.awp DESC NULLS FIRST,
                              h.wac DESC NULLS FIRST, h.nadac DESC NULLS FIRST) AS rk
    FROM f JOIN price_history h ON h.price_bin = '610415' AND h.ndc = f.product_id
         AND h.valid_from <= f.t_low AND f.t < h.valid_to
)
SELECT f.correlation_id, p.awp, p.wac, p.nadac
FROM f LEFT JOIN p ON p.correlation_id = f.correlation_id AND p.rk = 1
