-- Daily totals per schedule over the whole feed, copies counted once.
WITH f AS (
    SELECT DISTINCT *, CASE WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'dcaw\_%' ESCAPE '\' THEN 'A'
                            WHEN regexp_extract(source_file, '([^/]+)$', 1) LIKE 'rb\_%' ESCAPE '\' THEN 'B' END AS schedule
    FROM pos_feed
)
SELECT schedule, CAST(claim_timestamp AS DATE) AS day, count(*) FILTER (WHERE claim_status = 'PAID') AS paid,
       count(*) FILTER (WHERE claim_status = 'REVERSED') AS reversed,
       CAST(coalesce(sum(CASE WHEN claim_status = 'PAID' THEN coalesce(plan_pay, 0)
                              WHEN claim_status = 'REVERSED' THEN -coalesce(plan_pay, 0) END), 0) AS DECIMAL(18,2)) AS plan_pay
FROM f GROUP BY 1, 2
