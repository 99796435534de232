-- Net fee per month (fills by pay month, reversals by reversal month) and its trailing 3-month sum.
WITH f AS (SELECT DISTINCT correlation_id, valid_from, valid_to, coalesce(total_paid_response, 0) AS tpr
           FROM claims WHERE fill_status = 'filled'),
e AS (
    SELECT date_trunc('month', valid_from)::DATE AS m, -tpr AS cents FROM f
    UNION ALL
    SELECT date_trunc('month', valid_to)::DATE, tpr FROM f WHERE valid_to < TIMESTAMP '2300-01-01 00:00:00'
),
mm AS (SELECT m, sum(cents) AS cents FROM e GROUP BY m)
SELECT a.m AS month_start, CAST(a.cents / 100 AS DECIMAL(18,2)) AS month_fee,
       CAST((SELECT sum(b.cents) FROM mm b WHERE b.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m) / 100
            AS DECIMAL(18,2)) AS trailing_fee
FROM mm a
