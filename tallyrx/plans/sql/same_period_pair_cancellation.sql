-- 2024-03-01..15 feed rows without fills reversed in the same feed period.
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
)
SELECT claim_id, claim_status, schedule FROM kept
