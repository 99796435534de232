-- Authorizations of fill rows with no pharmacy version at noon of the service date.
WITH f AS (
    SELECT authorization_number, npi, CAST(claim_date_of_service AS TIMESTAMP) + INTERVAL 12 HOUR AS probe
    FROM claims WHERE fill_status = 'filled'
),
before AS (SELECT DISTINCT authorization_number FROM f),
after AS (
    SELECT DISTINCT f.authorization_number FROM f
    JOIN pharmacy_history h ON h.npi = f.npi AND h.valid_from <= f.probe AND f.probe < h.valid_to
)
SELECT authorization_number, 'lost' AS side FROM before WHERE authorization_number NOT IN (SELECT * FROM after)
UNION ALL
SELECT authorization_number, 'gained' FROM after WHERE authorization_number NOT IN (SELECT * FROM before)
