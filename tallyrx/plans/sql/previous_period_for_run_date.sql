-- Latest complete half-month, month, quarter and year before each run date.
WITH r AS (SELECT DISTINCT CAST(valid_from AS DATE) AS run_date FROM claims),
b AS (
    SELECT run_date, date_trunc('month', run_date)::DATE AS m, date_trunc('quarter', run_date)::DATE AS q,
           date_trunc('year', run_date)::DATE AS y FROM r
)
SELECT run_date, 'half' AS kind,
       CASE WHEN day(run_date) >= 16 THEN m ELSE (m - INTERVAL 1 MONTH + INTERVAL 15 DAY)::DATE END AS period_start,
       CASE WHEN day(run_date) >= 16 THEN (m + INTERVAL 14 DAY)::DATE ELSE (m - INTERVAL 1 DAY)::DATE END AS period_end
FROM b
UNION ALL SELECT run_date, 'month', (m - INTERVAL 1 MONTH)::DATE, (m - INTERVAL 1 DAY)::DATE FROM b
UNION ALL SELECT run_date, 'quarter', (q - INTERVAL 3 MONTH)::DATE, (q - INTERVAL 1 DAY)::DATE FROM b
UNION ALL SELECT run_date, 'year', (y - INTERVAL 1 YEAR)::DATE, (y - INTERVAL 1 DAY)::DATE FROM b
