-- Billing periods of every service date.
SELECT d AS claim_date_of_service,
       CASE WHEN day(d) <= 15 THEN date_trunc('month', d) ELSE date_trunc('month', d) + INTERVAL 15 DAY END::DATE AS half_start,
       CASE WHEN day(d) <= 15 THEN date_trunc('month', d) + INTERVAL 14 DAY ELSE last_day(d) END::DATE AS half_end,
       date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end,
       date_trunc('quarter', d)::DATE AS quarter_start,
       (date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end,
       date_trunc('year', d)::DATE AS year_start,
       'Q' || quarter(d) || strftime(d, '%y') AS quarter_label
FROM (SELECT DISTINCT claim_date_of_service AS d FROM claims)
