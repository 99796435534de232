-- Configuration band matches of each 2024-03-01..15 feed claim.
WITH r AS (SELECT DISTINCT *, strptime(date_filled, '%Y%m%d')::DATE AS fill_date,
           CASE WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'dcaw\_%' ESCAPE '\' THEN 'A'
                WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'rb\_%' ESCAPE '\' THEN 'B' END AS schedule
    FROM pos_feed
    WHERE strptime(substr(source_file, 1, 10), '%Y.%m.%d')::DATE BETWEEN DATE '2024-03-02' AND DATE '2024-03-16'),
c AS (SELECT ndc, brand_channel_name, payout_type, CAST(payout_price AS DECIMAL(18,0)) / 100 AS payout_price,
           CASE WHEN default_quantity IS NULL OR default_quantity = 0 THEN NULL
                ELSE round(CAST(payout_price AS DECIMAL(18,0)) / 100 / default_quantity, 6) END AS price_per_unit,
           default_quantity, coalesce(min_quantity, 0) AS min_quantity, coalesce(max_quantity, 9999999) AS max_quantity,
           coalesce(min_ds, 0) AS min_ds, coalesce(max_ds, 9999999) AS max_ds, valid_from, valid_to
    FROM pos_config),
m AS (
    SELECT r.claim_id, count(c.ndc) AS matches, max(c.payout_type) AS pt, max(c.price_per_unit) AS ppu,
           max(c.payout_price) AS pp
    FROM r r LEFT JOIN c ON c.ndc = r.ndc AND c.brand_channel_name = r.channel
     AND c.valid_from <= CAST(r.fill_date AS TIMESTAMP) + INTERVAL 12 HOUR
     AND CAST(r.fill_date AS TIMESTAMP) + INTERVAL 12 HOUR < c.valid_to
     AND c.min_quantity <= r.drug_quantity AND r.drug_quantity <= c.max_quantity
     AND c.min_ds <= r.drug_days_supply AND r.drug_days_supply <= c.max_ds
    GROUP BY r.claim_id
)
SELECT claim_id, matches, CASE WHEN matches = 1 THEN pt END AS payout_type,
       CAST(CASE WHEN matches = 1 THEN ppu END AS DECIMAL(18,6)) AS price_per_unit
FROM m
