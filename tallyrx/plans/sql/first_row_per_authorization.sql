-- Earliest-paid fill row per authorization number; ties by smallest correlation id.
SELECT authorization_number, correlation_id, rx_id, valid_from, valid_to
FROM (
    SELECT *, row_number() OVER (PARTITION BY authorization_number
                                 ORDER BY valid_from, correlation_id) AS rk
    FROM claims WHERE fill_status = 'filled'
) WHERE rk = 1
