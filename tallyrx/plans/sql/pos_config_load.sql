-- Payout configuration with open bounds filled and a per-unit price.
SELECT ndc, brand_channel_name, payout_type, CAST(payout_price AS DECIMAL(18,2)) AS payout_price,
       CAST(price_per_unit AS DECIMAL(18,6)) AS price_per_unit, default_quantity,
       CAST(min_quantity AS DECIMAL(12,4)) AS min_quantity, CAST(max_quantity AS DECIMAL(12,4)) AS max_quantity,
       CAST(min_ds AS INTEGER) AS min_ds, CAST(max_ds AS INTEGER) AS max_ds, valid_from, valid_to
FROM (SELECT ndc, brand_channel_name, payout_type, CAST(payout_price AS DECIMAL(18,0)) / 100 AS payout_price,
           CASE WHEN default_quantity IS NULL OR default_quantity = 0 THEN NULL
                ELSE round(CAST(payout_price AS DECIMAL(18,0)) / 100 / default_quantity, 6) END AS price_per_unit,
           default_quantity, coalesce(min_quantity, 0) AS min_quantity, coalesce(max_quantity, 9999999) AS max_quantity,
           coalesce(min_ds, 0) AS min_ds, coalesce(max_ds, 9999999) AS max_ds, valid_from, valid_to
    FROM pos_config)
