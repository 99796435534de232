-- Statement per schedule for 2024-03-01..15: counts, plan pay and 45% of profit.
WITH r AS (SELECT DISTINCT *, strptime(date_filled, '%Y%m%d')::DATE AS fill_date,
           CASE WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'dcaw\_%' ESCAPE '\' THEN 'A'
                WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'rb\_%' ESCAPE '\' THEN 'B' END AS schedule
    FROM pos_feed
    WHERE strptime(substr(source_file, 1, 10), '%Y.%m.%d')::DATE BETWEEN DATE '2024-03-02' AND DATE '2024-03-16'),
kept AS (
    SELECT * FROM r p WHERE claim_status = 'PAID'
      AND NOT EXISTS (SELECT 1 FROM r x WHERE x.claim_status = 'REVERSED' AND x.claim_reference_id = p.claim_id)
    UNION ALL
    SELECT * FROM r v WHERE claim_status <> 'PAID'
      AND NOT EXISTS (SELECT 1 FROM r x WHERE x.claim_status = 'PAID' AND x.claim_id = v.claim_reference_id)
),
c AS (SELECT ndc, brand_channel_name, payout_type, CAST(payout_price AS DECIMAL(18,0)) / 100 AS payout_price,
           CASE WHEN default_quantity IS NULL OR default_quantity = 0 THEN NULL
                ELSE round(CAST(payout_price AS DECIMAL(18,0)) / 100 / default_quantity, 6) END AS price_per_unit,
           default_quantity, coalesce(min_quantity, 0) AS min_quantity, coalesce(max_quantity, 9999999) AS max_quantity,
           coalesce(min_ds, 0) AS min_ds, coalesce(max_ds, 9999999) AS max_ds, valid_from, valid_to
    FROM pos_config),
m AS (
    SELECT r.claim_id, count(c.ndc) AS matches, max(c.payout_type) AS pt, max(c.price_per_unit) AS ppu,
           max(c.payout_price) AS pp
    FROM kept r LEFT JOIN c ON c.ndc = r.ndc AND c.brand_channel_name = r.channel
     AND c.valid_from <= CAST(r.fill_date AS TIMESTAMP) + INTERVAL 12 HOUR
     AND CAST(r.fill_date AS TIMESTAMP) + INTERVAL 12 HOUR < c.valid_to
     AND c.min_quantity <= r.drug_quantity AND r.drug_quantity <= c.max_quantity
     AND c.min_ds <= r.drug_days_supply AND r.drug_days_supply <= c.max_ds
    GROUP BY r.claim_id
),
x AS (
    SELECT k.*, m.pt, m.ppu, m.pp, CASE WHEN k.claim_status = 'PAID' THEN 1 ELSE -1 END AS sign
    FROM kept k JOIN m ON m.claim_id = k.claim_id AND m.matches = 1
),
p AS (
    SELECT *, CASE WHEN pt = 'buydown_price' THEN coalesce(copay_amount, 0) - coalesce(drug_quantity, 0) * coalesce(ppu, 0)
                   WHEN pt = 'fixed_buydown' THEN coalesce(copay_amount, 0) - pp
                   ELSE coalesce(drug_quantity, 0) * coalesce(ppu, 0) - abs(coalesce(plan_pay, 0)) END AS profit
    FROM x
)
SELECT schedule, count(*) FILTER (WHERE sign = 1) AS fills, count(*) FILTER (WHERE sign = -1) AS reversals,
       CAST(sum(sign) AS BIGINT) AS net_claims, CAST(sum(sign * coalesce(plan_pay, 0)) AS DECIMAL(18,2)) AS plan_pay,
       CAST(round(0.45 * sum(sign * profit), 2) AS DECIMAL(18,2)) AS share
FROM p GROUP BY schedule
