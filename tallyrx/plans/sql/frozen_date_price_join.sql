-- NADAC prices and flag frozen at 2024-01-03 12:00; AWP and WAC at the service date.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
snap_p AS (
    SELECT ndc, nadac, gpi_nadac FROM (
        SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY valid_from DESC, nadac NULLS LAST,
                                     gpi_nadac NULLS LAST) AS rk
        FROM price_history WHERE price_bin = '610415'
          AND valid_from <= TIMESTAMP '2024-01-03 12:00:00' AND TIMESTAMP '2024-01-03 12:00:00' < valid_to)
    WHERE rk = 1
),
snap_d AS (
    SELECT ndc, nadac_is_generic FROM (
        SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY valid_from DESC, nadac_is_generic NULLS LAST) AS rk
        FROM drug_history
        WHERE valid_from <= TIMESTAMP '2024-01-03 12:00:00' AND TIMESTAMP '2024-01-03 12:00:00' < valid_to)
    WHERE rk = 1
),
cur AS (
    SELECT f.correlation_id, h.awp, h.wac,
           row_number() OVER (PARTITION BY f.correlation_id ORDER BY h.valid_from DESC, h.awp NULLS LAST,
                              h.wac NULLS LAST) AS rk
    FROM f JOIN price_history h ON h.price_bin = '610415' AND h.ndc = f.product_id
         AND h.valid_from <= f.probe AND f.probe < h.valid_to
)
SELECT f.correlation_id, sp.nadac, sp.gpi_nadac, sd.nadac_is_generic, cur.awp, cur.wac
FROM f
LEFT JOIN snap_p sp ON sp.ndc = f.product_id
LEFT JOIN snap_d sd ON sd.ndc = f.product_id
LEFT JOIN cur ON cur.correlation_id = f.correlation_id AND cur.rk = 1
