-- Cleaned excluded-list reason (smallest if several) and four-dollar list flag at noon of service.
WITH f AS (
    SELECT DISTINCT correlation_id, product_id, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
)
SELECT correlation_id,
       (SELECT min(trim(regexp_replace(l.reason, '^[A-Za-z0-9]{3}-', ''))) FROM drug_lists l
        WHERE l.list_name = 'excluded' AND l.ndc = f.product_id
          AND l.valid_from <= f.probe AND f.probe < l.valid_to) AS exclusion_reason,
       EXISTS (SELECT 1 FROM drug_lists l WHERE l.list_name = 'four_dollar' AND l.ndc = f.product_id
               AND l.valid_from <= f.probe AND f.probe < l.valid_to) AS on_four_dollar_list
FROM f
