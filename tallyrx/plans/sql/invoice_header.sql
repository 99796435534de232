-- Invoice date, due date (30 days) and number (seed 21030 plus weeks since 2021-04-01).
WITH c AS (
    SELECT *, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe,
           row_number() OVER () AS rid FROM claims
),
ph AS (
    SELECT c.valid_from, h.chain_code,
           row_number() OVER (PARTITION BY c.rid ORDER BY h.valid_from DESC, h.chain_code) AS rk
    FROM c JOIN pharmacy_history h ON h.npi = c.npi AND h.valid_from <= c.probe AND c.probe < h.valid_to
),
m AS (SELECT DISTINCT chain_code, date_trunc('month', valid_from)::DATE AS period_start FROM ph WHERE rk = 1)
SELECT chain_code, period_start, (last_day(period_start) + INTERVAL 1 DAY)::DATE AS invoice_date,
       (last_day(period_start) + INTERVAL 30 DAY)::DATE AS due_date,
       CAST(21030 + (date_diff('day', DATE '2021-04-01', last_day(period_start) + INTERVAL 1 DAY) // 7) AS VARCHAR)
           AS invoice_number
FROM m
